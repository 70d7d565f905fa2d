SELECT *,
    (SELECT count(*) FROM as_of_litiges WHERE statut_litige = 'ouvert' AND as_of_date = figures.as_of_date)
        AS nb_litiges_ouverts_total,
    (SELECT count(DISTINCT client_id) - count(DISTINCT client_id) FILTER (statut_contrat IN ('actif', 'suspendu'))
        FROM as_of_contrats WHERE as_of_date = figures.as_of_date) AS nb_clients_churn,
    @percentage(montant_recouvre_total, montant_du_total) AS taux_recouvrement_global
FROM (
    SELECT as_of_date, count(id_client) AS nb_clients_total, sum(montant_du) AS montant_du_total,
        sum(montant_recouvre) AS montant_recouvre_total,
        sum((niveau_risque_calcule = 'CRITIQUE')::INTEGER)::BIGINT AS nb_clients_critique,
        sum((niveau_risque_calcule = 'ELEVE')::INTEGER)::BIGINT AS nb_clients_eleve
    FROM kpi_days LEFT JOIN client_mart_as_of USING (as_of_date) GROUP BY 1) AS figures
