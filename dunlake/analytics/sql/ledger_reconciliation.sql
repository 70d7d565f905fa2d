SELECT type_piece, piece_id,
    CASE WHEN postings IS NULL THEN 'not_posted' WHEN found IS NULL THEN 'no_document'
        WHEN postings > 1 THEN 'posted_repeatedly'
        WHEN montant_document IS NULL OR montant_posted IS NULL THEN 'unreadable_amount'
        WHEN montant_document != montant_posted THEN 'amount_differs' END AS break_type,
    coalesce(postings, 0) AS nb_postings, montant_document, montant_posted
FROM (
    SELECT 'facture' AS type_piece, facture_id AS piece_id, montant_total AS montant_document, true AS found
    FROM typed_invoices
    UNION ALL SELECT 'paiement', paiement_id, montant_paye, true FROM typed_payments)
FULL JOIN (
    SELECT if(type_mouvement = 'débit', 'facture', 'paiement') AS type_piece, piece_id, count(*) AS postings,
        sum(montant)::DECIMAL(28, 2) AS montant_posted
    FROM typed_entries WHERE type_mouvement IN ('débit', 'crédit') GROUP BY 1, 2) USING (type_piece, piece_id)
WHERE piece_id IS NOT NULL AND break_type IS NOT NULL
