SELECT run_id, table_name, eventdate, if(erreur IS NULL, 'ok', 'erreur') AS statut, coalesce(landed, 0) AS lignes,
    erreur,
    if(erreur IS NULL, NULL, last_page) AS failed_page,
    CASE count(erreur) OVER run WHEN 0 THEN 'OK' WHEN count(*) OVER run THEN 'ERREUR' ELSE 'PARTIEL' END AS statut_run
FROM extraction_ends
LEFT JOIN (SELECT run_id, table_name, count(*) AS landed FROM landed_records GROUP BY ALL) USING (run_id, table_name)
WINDOW run AS (PARTITION BY run_id)
