SELECT *,
    (SELECT coalesce(sum(nb_litiges_ouverts), 0)::BIGINT FROM gold_litiges) AS nb_litiges_ouverts_total,
    (SELECT count(*) FROM gold_contrats WHERE statut_global = 'CLIENT_CHURN') AS nb_clients_churn,
    @percentage(montant_recouvre_total, montant_du_total) AS taux_recouvrement_global, '2025-08-01' AS eventdate
FROM (
    SELECT count(*) AS nb_clients_total, sum(montant_du) AS montant_du_total,
        sum(montant_recouvre) AS montant_recouvre_total,
        sum(if(niveau_risque_calcule = 'CRITIQUE', 1, 0))::BIGINT AS nb_clients_critique,
        sum(if(niveau_risque_calcule = 'ELEVE', 1, 0))::BIGINT AS nb_clients_eleve
    FROM gold_recouvrement)
