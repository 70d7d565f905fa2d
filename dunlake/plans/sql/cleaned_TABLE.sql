SELECT $cleaned, eventdate AS snapshot_date, landed_at FROM bronze_$table
