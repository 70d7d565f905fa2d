SELECT bucket_anciennete,
    CASE WHEN late <= 30 THEN '0-30 jours' WHEN late <= 60 THEN '31-60 jours' WHEN late <= 90 THEN '61-90 jours'
        WHEN late <= 180 THEN '91-180 jours' WHEN late <= 365 THEN '181-365 jours' WHEN late > 365 THEN '365+ jours'
        END AS actual_bucket,
    count(*) AS nb_rows, count(DISTINCT client_id) AS nb_clients,
    coalesce(sum(@as_amount(montant_impaye)), 0)::DECIMAL(28, 2) AS montant
FROM (SELECT *, @as_int(jours_retard) AS late FROM current_impayes)
WHERE @is_bucket(bucket_anciennete) AND actual_bucket != bucket_anciennete GROUP BY 1, 2
