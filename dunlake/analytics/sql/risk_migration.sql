SELECT coalesce(earlier.niveau_risque_calcule, 'NOUVEAU') AS from_level, later.niveau_risque_calcule AS to_level,
    count(*) AS nb_clients, coalesce(sum(earlier.montant_impaye_total), 0) AS montant_before,
    sum(later.montant_impaye_total) AS montant_after
FROM gold_recouvrement AS later
LEFT JOIN client_mart_as_of AS earlier ON earlier.id_client = later.id_client AND as_of_date = DATE '2025-03-31'
GROUP BY 1, 2
