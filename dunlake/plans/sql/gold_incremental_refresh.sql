WITH earlier AS (SELECT * EXCLUDE (as_of_date) FROM client_mart_as_of WHERE as_of_date = DATE '2025-05-31')
SELECT id_client, if(earlier.montant_du IS NULL, 'insert', 'update') AS change_type, changed.montant_du,
    changed.montant_recouvre, changed.montant_impaye_total, changed.niveau_risque_calcule,
    earlier.montant_du AS old_montant_du, earlier.niveau_risque_calcule AS old_niveau_risque
FROM (SELECT * EXCLUDE (eventdate) FROM gold_recouvrement EXCEPT FROM earlier) AS changed
LEFT JOIN earlier USING (id_client)
