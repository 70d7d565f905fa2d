SELECT *, montant_total - montant_paye::DECIMAL(38, 2) AS reste,
    CASE WHEN reste IS NULL THEN 'INCONNU' WHEN reste < 0 THEN 'TROP_PERCU' WHEN reste = 0 THEN 'SOLDEE'
        WHEN montant_paye > 0 THEN 'PARTIELLE' ELSE 'IMPAYEE' END AS statut,
    EXISTS (FROM current_litiges WHERE facture_id = settled.facture_id AND statut_litige IN ('ouvert', 'en cours'))
        AS en_litige
FROM (
    SELECT facture_id, invoice.client_id, montant_total, count(payment.record_id) AS nb_paiements,
        coalesce(sum(montant_paye), 0)::DECIMAL(28, 2) AS montant_paye, max(date_paiement) AS dernier_paiement
    FROM typed_invoices AS invoice LEFT JOIN typed_payments AS payment USING (facture_id)
    WHERE facture_id IS NOT NULL GROUP BY 1, 2, 3) AS settled
