-- The answer that counts for each page that has one.
SELECT *,
    coalesce(json_type(envelope) = 'OBJECT' AND coalesce(json_type(envelope, '/donnees'), 'ARRAY') = 'ARRAY', false)
        AS readable,
    CASE WHEN readable THEN coalesce(json_array_length(envelope, '/donnees'), 0)::BIGINT END AS nb_records,
    coalesce(readable AND json_extract(envelope, '/a_page_suivante')::VARCHAR = 'true', false) AS has_next
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS envelope FROM api_pages
    WHERE attempt BETWEEN 1 AND 3 AND http_status BETWEEN 200 AND 299
    QUALIFY row_number() OVER (PARTITION BY run_id, table_name, page ORDER BY attempt, response_id) = 1)
