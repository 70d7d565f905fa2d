SELECT *, @percentage(montant_recouvre_total, montant_dette_total) AS taux_recouvrement_agence,
    '2025-08-01' AS eventdate
FROM (
    SELECT agence_recouvrement, count(dossier_id) AS nb_dossiers,
        sum(@as_amount(montant_total_dette))::DECIMAL(28, 2) AS montant_dette_total,
        sum(coalesce(montant_recouvre, 0)) AS montant_recouvre_total, count(DISTINCT client_id) AS nb_clients
    FROM current_dossiers_recouvrement LEFT JOIN gold_recouvrement ON client_id = id_client
    WHERE @is_agency(agence_recouvrement) GROUP BY 1)
