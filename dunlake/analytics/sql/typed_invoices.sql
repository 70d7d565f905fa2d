SELECT * REPLACE (@as_amount(montant_total) AS montant_total, @as_date(date_emission) AS date_emission,
    @as_date(date_echeance) AS date_echeance)
FROM current_factures
