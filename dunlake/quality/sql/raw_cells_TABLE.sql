-- The weightless row of nulls keeps the columns of an empty table.
SELECT '$table' AS table_name, column_name, raw_value, sum(weight)::BIGINT AS copies
FROM (SELECT *, 1 AS weight FROM bronze_$table UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN ($text_columns))
GROUP BY ALL
