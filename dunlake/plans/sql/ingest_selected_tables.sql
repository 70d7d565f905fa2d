SELECT run_id, CASE count(landed) WHEN 3 THEN 'OK' WHEN 0 THEN 'ERREUR' ELSE 'PARTIEL' END AS statut,
    coalesce(string_agg(table_name, ',' ORDER BY place) FILTER (landed IS NOT NULL), '') AS tables_traitees,
    coalesce(string_agg(table_name, ',' ORDER BY place) FILTER (landed IS NULL), '') AS tables_en_erreur,
    coalesce(sum(landed), 0)::BIGINT AS lignes, count(landed) > 0 AS silver_due
FROM (SELECT DISTINCT run_id FROM api_pages)
JOIN (VALUES (1, 'factures'), (2, 'impayes'), (3, 'litiges')) AS listed (place, table_name) ON true
LEFT JOIN (SELECT run_id, table_name, lignes AS landed FROM ingest_run WHERE statut = 'ok') USING (run_id, table_name)
GROUP BY run_id
