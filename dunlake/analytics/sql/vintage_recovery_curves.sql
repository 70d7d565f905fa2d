WITH billed AS (
    SELECT *, date_trunc('month', date_emission)::DATE AS cohort_month FROM typed_invoices
    WHERE facture_id IS NOT NULL AND date_emission IS NOT NULL AND montant_total > 0
), points AS (
    SELECT cohort_month, unnest(range(13))::INTEGER AS age_months, count(*) AS nb_factures,
        sum(montant_total)::DECIMAL(28, 2) AS montant_facture
    FROM billed GROUP BY 1
)
SELECT *, montant_cumule::DOUBLE / montant_facture::DOUBLE AS part_recouvree
FROM (
    SELECT *, (
        SELECT coalesce(sum(montant_paye), 0) FROM billed JOIN typed_payments USING (facture_id)
        WHERE cohort_month = points.cohort_month AND montant_paye > 0
            AND date_diff('month', cohort_month, date_paiement) <= age_months) AS montant_cumule
    FROM points)
