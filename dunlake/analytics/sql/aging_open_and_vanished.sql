SELECT bucket_anciennete, count(impaye_id) FILTER (is_open) AS nb_open,
    count(impaye_id) FILTER (NOT is_open) AS nb_vanished,
    coalesce(sum(amount) FILTER (is_open), 0)::DECIMAL(28, 2) AS montant_open,
    coalesce(sum(amount) FILTER (NOT is_open), 0)::DECIMAL(28, 2) AS montant_vanished,
    count(DISTINCT client_id) FILTER (is_open) AS nb_clients_open
FROM (
    SELECT *, @as_amount(montant_impaye) AS amount,
        snapshot_date = (SELECT max(eventdate) FROM bronze_impayes) AS is_open
    FROM current_impayes WHERE @is_bucket(bucket_anciennete))
GROUP BY 1
