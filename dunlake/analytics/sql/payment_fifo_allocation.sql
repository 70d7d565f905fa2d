WITH owed AS (
    SELECT *, sum(montant_total) OVER (PARTITION BY client_id ORDER BY date_emission, facture_id) AS billed
    FROM typed_invoices WHERE facture_id IS NOT NULL AND montant_total > 0 AND date_emission IS NOT NULL
), received AS (
    SELECT *, sum(montant_paye) OVER (PARTITION BY client_id ORDER BY date_paiement, paiement_id) AS paid
    FROM typed_payments WHERE paiement_id IS NOT NULL AND montant_paye > 0 AND date_paiement IS NOT NULL
)
SELECT client_id, paiement_id, owed.facture_id,
    (least(billed, paid) - greatest(billed - montant_total, paid - montant_paye))::DECIMAL(18, 2) AS montant_affecte,
    (date_paiement - date_emission)::INTEGER AS delai_jours
FROM owed JOIN received USING (client_id)
WHERE billed - montant_total < paid AND paid - montant_paye < billed
