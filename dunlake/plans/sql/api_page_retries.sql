SELECT run_id, table_name, page, coalesce(attempt, 3) AS attempts, 5 * (attempts - 1) AS wait_seconds,
    coalesce(http_status, third_status) AS last_status,
    CASE WHEN readable THEN 'ok' WHEN NOT readable THEN 'bad_body' ELSE 'unreachable' END AS outcome, nb_records
FROM (
    SELECT run_id, table_name, page, first(http_status ORDER BY response_id) FILTER (attempt = 3) AS third_status
    FROM api_pages GROUP BY ALL)
LEFT JOIN answered_pages USING (run_id, table_name, page)
