SELECT $columns, 'api_externe' AS source, '$table' AS table_name, '2025-08-01' AS eventdate, record_id
FROM current_$table
