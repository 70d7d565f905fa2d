SELECT date_trunc('month', date_relance)::DATE AS month_start, type_relance, count(*) AS nb_promesses,
    count(*) FILTER (kept) AS nb_tenues, 100 * nb_tenues / nb_promesses AS taux_tenue
FROM (
    SELECT *, EXISTS (
        FROM typed_payments WHERE facture_id = promise.facture_id AND montant_paye > 0
            AND date_paiement BETWEEN date_relance AND date_relance + 30) AS kept
    FROM dated_reminders AS promise WHERE resultat = 'promesse de paiement' AND facture_id IS NOT NULL)
GROUP BY 1, 2
