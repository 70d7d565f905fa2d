WITH expected AS (
    SELECT table_name, unnest((SELECT list(DISTINCT eventdate) FROM snapshot_sizes_all)) AS eventdate
    FROM snapshot_sizes_all GROUP BY table_name
), days AS (
    SELECT table_name, eventdate, count(landed_at) AS nb_snapshots, arg_max(nb_rows, landed_at) AS nb_rows
    FROM expected LEFT JOIN snapshot_sizes_all USING (table_name, eventdate)
    WHERE eventdate IS NOT NULL GROUP BY table_name, eventdate
)
SELECT *, lag(nb_rows IGNORE NULLS) OVER (PARTITION BY table_name ORDER BY eventdate) AS previous_rows,
    CASE WHEN nb_rows IS NULL THEN 'missing' WHEN nb_rows < 0.8::DOUBLE * previous_rows THEN 'shrunk' ELSE 'ok' END
        AS status
FROM days
