SELECT '$table' AS table_name, snapshot_date AS eventdate, if(client_id IS NULL, 'null_client', 'test_client') AS fate
FROM cleaned_$table WHERE client_id IS NULL OR client_id IN ('999999', '9999999')
UNION ALL
SELECT '$table', snapshot_date, CASE
    WHEN row_number() OVER (PARTITION BY $key ORDER BY snapshot_date DESC, landed_at DESC, record_id) > 1
        THEN 'superseded'
    WHEN $valid_amount THEN 'kept' ELSE 'bad_amount' END
FROM versions_$table
