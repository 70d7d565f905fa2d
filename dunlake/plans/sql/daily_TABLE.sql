SELECT * FROM versions_$table
QUALIFY row_number() OVER (PARTITION BY $key, snapshot_date ORDER BY landed_at DESC, record_id) = 1
    AND $key IS NOT NULL
