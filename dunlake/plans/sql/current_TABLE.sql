SELECT * FROM versions_$table
QUALIFY row_number() OVER (PARTITION BY $key ORDER BY snapshot_date DESC, landed_at DESC, record_id) = 1
    AND $valid_amount
