SELECT table_name, to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS window_start, count(*) AS nb_rows,
    count(*) FILTER (client_id IS NULL) AS nb_null_client,
    count(*) FILTER (client_id IN ('999999', '9999999')) AS nb_test_client,
    count(*) FILTER (@utc_date(landed_at) > snapshot_date + 1) AS nb_late
FROM (
    SELECT 'factures' AS table_name, client_id, snapshot_date, landed_at FROM cleaned_factures
    UNION ALL SELECT 'paiements', client_id, snapshot_date, landed_at FROM cleaned_paiements
    UNION ALL SELECT 'mouvements_financiers', client_id, snapshot_date, landed_at FROM cleaned_mouvements_financiers)
GROUP BY 1, 2
