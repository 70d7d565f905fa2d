SELECT column_name, text_value, if(column_name LIKE 'montant%', @as_amount(text_value), NULL) AS as_amount,
    if(column_name = 'jours_retard', @as_int(text_value), NULL) AS as_int,
    if(column_name = 'date_echeance', @as_date(text_value), NULL) AS as_date, count(*) AS nb_rows
FROM (
    SELECT 'montant_total' AS column_name, montant_total AS text_value FROM current_factures
    UNION ALL SELECT 'date_echeance', date_echeance FROM current_factures
    UNION ALL SELECT 'montant_paye', montant_paye FROM current_paiements
    UNION ALL SELECT 'montant_impaye', montant_impaye FROM current_impayes
    UNION ALL SELECT 'jours_retard', jours_retard FROM current_impayes
    UNION ALL SELECT 'montant_total_dette', montant_total_dette FROM current_dossiers_recouvrement)
WHERE text_value IS NOT NULL GROUP BY 1, 2
