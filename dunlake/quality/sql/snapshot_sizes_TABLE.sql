SELECT '$table' AS table_name, eventdate, landed_at, count(*) AS nb_rows
FROM bronze_$table GROUP BY GROUPING SETS ((eventdate, landed_at), ())
