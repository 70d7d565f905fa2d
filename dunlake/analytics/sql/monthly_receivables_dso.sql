SELECT *, sum(montant_facture - montant_paye) OVER (PARTITION BY segment ORDER BY month_start) AS encours,
    CASE WHEN montant_facture > 0 THEN encours::DOUBLE / montant_facture::DOUBLE * day(last_day(month_start)) END AS dso
FROM (
    SELECT segment, date_trunc('month', dated)::DATE AS month_start, sum(billed)::DECIMAL(28, 2) AS montant_facture,
        sum(paid)::DECIMAL(28, 2) AS montant_paye
    FROM (SELECT client_id, date_emission AS dated, montant_total AS billed, 0 AS paid FROM typed_invoices
        UNION ALL SELECT client_id, date_paiement, 0, montant_paye FROM typed_payments)
    JOIN current_clients USING (client_id)
    WHERE dated IS NOT NULL AND billed IS NOT NULL AND paid IS NOT NULL GROUP BY 1, 2)
