-- Every covered day is listed; consecutive days have the same distance to their rank.
WITH covered AS (
    SELECT contrat_id, first_day, first_day + unnest(range(final_day - first_day + 1))::INTEGER AS covered_day
    FROM (SELECT contrat_id, @as_date(date_debut) AS first_day,
        coalesce(@as_date(date_fin), DATE '2025-08-01') AS final_day FROM current_suspensions_ligne)
    WHERE contrat_id IS NOT NULL AND first_day <= final_day
)
SELECT contrat_id, min(covered_day) AS date_debut, max(covered_day) AS date_fin,
    count(DISTINCT covered_day)::INTEGER AS nb_jours, count(*) FILTER (covered_day = first_day) AS nb_suspensions
FROM (SELECT *, covered_day - (dense_rank() OVER (PARTITION BY contrat_id ORDER BY covered_day))::INTEGER AS episode
    FROM covered)
GROUP BY contrat_id, episode
