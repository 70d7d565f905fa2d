SELECT * REPLACE (try_cast(montant::VARCHAR AS DECIMAL(18, 2)) AS montant, @as_date(date_mouvement) AS date_mouvement)
FROM current_mouvements_financiers
