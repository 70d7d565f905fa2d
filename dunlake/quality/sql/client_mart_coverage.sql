WITH facts AS (
    SELECT 'factures' AS table_name, client_id, montant_total AS amount FROM current_factures
    UNION ALL SELECT 'paiements', client_id, montant_paye FROM current_paiements
    UNION ALL SELECT 'impayes', client_id, montant_impaye FROM current_impayes
    UNION ALL SELECT 'dossiers_recouvrement', client_id, montant_total_dette FROM current_dossiers_recouvrement
)
SELECT table_name,
    CASE WHEN client_id NOT IN (SELECT client_id FROM current_clients) THEN 'unknown_client'
        WHEN @as_amount(amount) IS NULL THEN 'unreadable_amount' ELSE 'counted' END AS fate,
    count(*) AS nb_rows, coalesce(sum(@as_amount(amount)), 0) AS montant
FROM facts GROUP BY 1, 2
