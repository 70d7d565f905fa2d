SELECT *,
    (SELECT count(*) FROM refreshed_litiges WHERE statut_litige = 'ouvert') AS nb_litiges_ouverts_total,
    (SELECT count(DISTINCT client_id) - count(DISTINCT client_id) FILTER (statut_contrat IN ('actif', 'suspendu'))
        FROM refreshed_contrats) AS nb_clients_churn,
    @percentage(montant_recouvre_total, montant_du_total) AS taux_recouvrement_global, '2025-08-01' AS eventdate
FROM (
    SELECT count(*) AS nb_clients_total, sum(coalesce(billed, 0)) AS montant_du_total,
        sum(coalesce(paid, 0)) AS montant_recouvre_total, sum(if(late > 360, 1, 0))::BIGINT AS nb_clients_critique,
        sum(if(late BETWEEN 181 AND 360, 1, 0))::BIGINT AS nb_clients_eleve
    FROM refreshed_clients
    LEFT JOIN (SELECT client_id, sum(@as_amount(montant_total)) billed FROM refreshed_factures GROUP BY 1)
        USING (client_id)
    LEFT JOIN (SELECT client_id, sum(@as_amount(montant_paye)) paid FROM refreshed_paiements GROUP BY 1)
        USING (client_id)
    LEFT JOIN (SELECT client_id, max(@as_int(jours_retard)) late FROM refreshed_impayes GROUP BY 1) USING (client_id))
