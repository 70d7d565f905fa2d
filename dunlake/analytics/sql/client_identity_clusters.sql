WITH RECURSIVE contacts AS (
    SELECT client_id, min(client_id) OVER (PARTITION BY kind, contact) AS hub
    FROM current_clients UNPIVOT (contact FOR kind IN (email, telephone))
), links AS (
    SELECT client_id AS a, hub AS b FROM contacts UNION SELECT hub, client_id FROM contacts
), reach (origin, client_id) AS (
    SELECT client_id, client_id FROM current_clients
    UNION SELECT origin, b FROM reach JOIN links ON a = client_id WHERE origin < b
)
SELECT client_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    sum(montant_impaye_total) OVER (PARTITION BY cluster_id) AS cluster_impaye
FROM (SELECT client_id, min(origin) AS cluster_id FROM reach GROUP BY 1) JOIN gold_recouvrement ON id_client = client_id
