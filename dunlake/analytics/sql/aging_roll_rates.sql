SELECT *, nb_impayes / sum(nb_impayes) OVER (PARTITION BY from_date, from_bucket) AS roll_rate
FROM (
    SELECT earlier.snapshot_date AS from_date, next_day AS to_date, earlier.bucket_anciennete AS from_bucket,
        CASE WHEN later.impaye_id IS NULL THEN 'sorti' WHEN @is_bucket(later.bucket_anciennete)
            THEN later.bucket_anciennete ELSE 'invalide' END AS to_bucket,
        count(*) AS nb_impayes, coalesce(sum(@as_amount(earlier.montant_impaye)), 0)::DECIMAL(28, 2) AS montant
    FROM daily_impayes AS earlier JOIN snapshot_days_impayes USING (snapshot_date)
    LEFT JOIN daily_impayes AS later ON later.impaye_id = earlier.impaye_id AND later.snapshot_date = next_day
    WHERE next_day IS NOT NULL AND @is_bucket(earlier.bucket_anciennete) GROUP BY 1, 2, 3, 4)
