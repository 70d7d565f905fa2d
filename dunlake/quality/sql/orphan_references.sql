SELECT table_name, column_name, content AS missing_id, count(*) AS nb_rows
FROM silver_cells_all
WHERE (column_name = 'client_id' AND NOT EXISTS (FROM current_clients WHERE client_id = content))
    OR (column_name = 'facture_id' AND NOT EXISTS (FROM current_factures WHERE facture_id = content))
    OR (column_name = 'contrat_id' AND NOT EXISTS (FROM current_contrats WHERE contrat_id = content))
    OR (column_name = 'dossier_id' AND NOT EXISTS (FROM current_dossiers_recouvrement WHERE dossier_id = content))
GROUP BY ALL
