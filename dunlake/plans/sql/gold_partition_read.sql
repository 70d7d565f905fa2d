SELECT categorie_client, count(*) AS nb_clients, sum(montant_du) AS montant_du,
    sum(montant_recouvre) AS montant_recouvre,
    sum(montant_impaye_total) AS montant_impaye_total, sum(montant_dette_total) AS montant_dette_total
FROM gold_recouvrement GROUP BY 1
