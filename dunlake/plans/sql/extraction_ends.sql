-- The unbroken run of pages from 1 that each name a next one is as long as page numbers equal their ranks.
WITH leading_on AS (
    SELECT run_id, table_name, page FROM answered_pages WHERE has_next AND page >= 1
    QUALIFY page = row_number() OVER (PARTITION BY run_id, table_name ORDER BY page)
), ends AS (
    SELECT run_id, table_name, started, landed_at, coalesce(max(page), 0) + 1 AS page
    FROM (SELECT run_id, table_name, min(requested_at) started, max(requested_at) landed_at FROM api_pages GROUP BY ALL)
    LEFT JOIN leading_on USING (run_id, table_name) GROUP BY ALL
)
SELECT run_id, table_name, @utc_date(started) AS eventdate, landed_at, page AS last_page,
    CASE WHEN readable IS NULL THEN 'unreachable' WHEN NOT readable THEN 'bad_body' END AS erreur
FROM ends LEFT JOIN answered_pages USING (run_id, table_name, page)
