WITH objects AS (
    SELECT table_name, record, count(*) OVER (PARTITION BY table_name) AS nb_records
    FROM landed_records WHERE json_type(record) = 'OBJECT'
), kinds AS (
    SELECT table_name, nb_records, unnest(json_keys(record)) AS field,
        nullif(unnest(json_type(record, '$.*')), 'NULL') AS kind, unnest(json_extract_string(record, '$.*')) AS text
    FROM objects
)
SELECT table_name, field,
    CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) AND count(try_cast(text AS BIGINT)) = count(kind) THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' WHEN bool_and(kind = 'OBJECT') THEN 'struct'
        WHEN bool_and(kind = 'ARRAY') THEN 'array' ELSE 'string' END AS data_type,
    (row_number() OVER (PARTITION BY table_name ORDER BY field))::INTEGER AS position,
    count(kind) AS nb_filled, nb_records
FROM kinds GROUP BY table_name, field, nb_records
