SELECT id_client, row_number() OVER by_debt AS rang, montant_impaye_total,
    sum(montant_impaye_total) OVER by_debt AS montant_cumule,
    montant_cumule::DOUBLE / (sum(montant_impaye_total) OVER ())::DOUBLE AS part_montant,
    rang / count(*) OVER () AS part_clients
FROM gold_recouvrement WHERE montant_impaye_total > 0
WINDOW by_debt AS (ORDER BY montant_impaye_total DESC, id_client)
