SELECT run_id, table_name, eventdate, landed_at, unnest(json_extract(envelope, '$.donnees[*]')) AS record
FROM extraction_ends JOIN answered_pages USING (run_id, table_name)
WHERE erreur IS NULL AND page BETWEEN 1 AND last_page
