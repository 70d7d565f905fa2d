SELECT client_id AS id_client, count(relance_id) AS nb_relances_total,
    count(*) FILTER (resultat = 'paiement effectue') AS nb_paiements_suite_relance,
    count(*) FILTER (resultat = 'promesse de paiement') AS nb_promesses,
    count(*) FILTER (resultat = 'sans suite') AS nb_sans_suite,
    count(*) FILTER (resultat = 'refus') AS nb_refus,
    coalesce((20000 * nb_paiements_suite_relance + nb_relances_total) // nullif(2 * nb_relances_total, 0), 0) / 100
        AS taux_efficacite_relance,
    '2025-08-01' AS eventdate,
    CASE WHEN taux_efficacite_relance >= 50 THEN 'EFFICACE' WHEN taux_efficacite_relance >= 20 THEN 'MOYENNE'
        ELSE 'FAIBLE' END AS efficacite_categorie
FROM current_relances GROUP BY client_id
