SELECT paiement_id, lag(paiement_id) OVER alike AS previous_paiement_id, client_id, facture_id, montant_paye,
    date_paiement, (date_paiement - lag(date_paiement) OVER alike)::INTEGER AS ecart_jours
FROM typed_payments
WHERE paiement_id IS NOT NULL AND facture_id IS NOT NULL AND montant_paye > 0 AND date_paiement IS NOT NULL
WINDOW alike AS (PARTITION BY client_id, facture_id, montant_paye ORDER BY date_paiement, paiement_id)
QUALIFY ecart_jours <= 3
