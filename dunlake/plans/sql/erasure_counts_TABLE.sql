SELECT 'bronze_$table' AS table_name, count(*) AS rows_before,
    count(*) FILTER (client_id IS NULL OR client_id NOT IN (FROM erased_clients)) AS rows_after
FROM cleaned_$table
UNION ALL SELECT 'silver_$table', (SELECT count(*) FROM current_$table), count(*) FROM spared_$table
