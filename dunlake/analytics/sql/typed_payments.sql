SELECT * REPLACE (@as_amount(montant_paye) AS montant_paye, @as_date(date_paiement) AS date_paiement)
FROM current_paiements
