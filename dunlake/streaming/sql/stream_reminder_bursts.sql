WITH contacts AS (
    SELECT *, sent - lag(sent) OVER (PARTITION BY client_id ORDER BY sent) > 7 AS after_gap
    FROM (SELECT DISTINCT client_id, relance_id, @as_date(date_relance) AS sent FROM versions_relances)
    WHERE relance_id IS NOT NULL AND sent IS NOT NULL
)
SELECT client_id, min(sent) AS first_date, max(sent) AS last_date, count(*) AS nb_relances
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY client_id ORDER BY sent) AS burst FROM contacts)
GROUP BY client_id, burst
