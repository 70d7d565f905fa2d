-- Silver from the raw rows that an erasure leaves.
SELECT * FROM versions_$table WHERE client_id NOT IN (FROM erased_clients)
QUALIFY row_number() OVER (PARTITION BY $key ORDER BY snapshot_date DESC, landed_at DESC, record_id) = 1
    AND $valid_amount
