SELECT as_of_date, client_id AS id_client, nom AS nom_client, prenom, segment AS categorie_client,
    statut_client AS statut_recouvrement, score_risque,
    coalesce(billed, 0)::DECIMAL(28, 2) AS montant_du, coalesce(invoices, 0) AS nb_factures, last_due AS date_echeance,
    coalesce(paid, 0)::DECIMAL(28, 2) AS montant_recouvre,
    coalesce(unpaid, 0)::DECIMAL(28, 2) AS montant_impaye_total, coalesce(late, 0) AS jours_retard_max,
    coalesce(debt, 0)::DECIMAL(28, 2) AS montant_dette_total, coalesce(cases, 0) AS nb_dossiers,
    coalesce(@percentage(paid, billed), 0) AS taux_recouvrement, @risk_level(late) AS niveau_risque_calcule
FROM as_of_clients
LEFT JOIN (SELECT as_of_date, client_id, sum(@as_amount(montant_total)) billed, count(facture_id) invoices,
    max(date_echeance) last_due FROM as_of_factures GROUP BY 1, 2) USING (as_of_date, client_id)
LEFT JOIN (SELECT as_of_date, client_id, sum(@as_amount(montant_paye)) paid
    FROM as_of_paiements GROUP BY 1, 2) USING (as_of_date, client_id)
LEFT JOIN (SELECT as_of_date, client_id, sum(@as_amount(montant_impaye)) unpaid, max(@as_int(jours_retard)) late
    FROM as_of_impayes GROUP BY 1, 2) USING (as_of_date, client_id)
LEFT JOIN (SELECT as_of_date, client_id, sum(@as_amount(montant_total_dette)) debt, count(dossier_id) cases
    FROM as_of_dossiers_recouvrement GROUP BY 1, 2) USING (as_of_date, client_id)
