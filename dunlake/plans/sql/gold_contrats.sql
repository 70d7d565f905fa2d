SELECT client_id AS id_client, count(contrat_id) AS nb_contrats_total,
    count(*) FILTER (statut_contrat = 'actif') AS nb_contrats_actifs,
    count(*) FILTER (statut_contrat = 'résilié') AS nb_contrats_resilies,
    count(*) FILTER (statut_contrat = 'suspendu') AS nb_contrats_suspendus,
    CASE WHEN nb_contrats_actifs > 0 THEN 'CLIENT_ACTIF' WHEN nb_contrats_suspendus > 0 THEN 'CLIENT_SUSPENDU'
        ELSE 'CLIENT_CHURN' END AS statut_global,
    '2025-08-01' AS eventdate
FROM current_contrats GROUP BY client_id
