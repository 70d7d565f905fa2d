-- Silver rebuilt from scratch for each cut-off day.
SELECT * FROM cutoff_days JOIN versions_$table ON snapshot_date <= as_of_date
QUALIFY row_number() OVER (PARTITION BY as_of_date, $key ORDER BY snapshot_date DESC, landed_at DESC, record_id) = 1
