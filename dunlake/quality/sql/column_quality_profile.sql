SELECT table_name, column_name, sum(copies)::BIGINT AS nb_rows,
    sum(if(raw_value IS NULL, copies, 0))::BIGINT AS nb_null,
    sum(if(raw_value IS NOT NULL AND clean_value IS NULL, copies, 0))::BIGINT AS nb_disguised,
    sum(if(repaired != raw_value, copies, 0))::BIGINT AS nb_repaired,
    sum(if(raw_value IS DISTINCT FROM clean_value, copies, 0))::BIGINT AS nb_changed,
    count(DISTINCT raw_value) AS nb_distinct_raw, count(DISTINCT clean_value) AS nb_distinct_clean
FROM clean_cells GROUP BY 1, 2
