SELECT '$table' AS table_name, business_key, eventdate, landed_at, nb_rows, nb_versions,
    string_agg(name, ',' ORDER BY name) AS differing_columns
FROM (
    SELECT business_key, snapshot_date AS eventdate, landed_at, name, count(*) AS nb_rows,
        count(DISTINCT record_id) AS nb_versions
    FROM (SELECT $key AS business_key, * FROM versions_$table WHERE $key IS NOT NULL)
        UNPIVOT INCLUDE NULLS (content FOR name IN ($text_columns))
    GROUP BY ALL HAVING count(DISTINCT [content]) > 1 AND nb_versions > 1)
GROUP BY ALL
