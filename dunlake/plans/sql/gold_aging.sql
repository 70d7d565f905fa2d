SELECT bucket_anciennete, count(impaye_id) AS nb_impayes,
    sum(@as_amount(montant_impaye))::DECIMAL(28, 2) AS montant_total,
    count(DISTINCT client_id) AS nb_clients_concernes, '2025-08-01' AS eventdate
FROM current_impayes WHERE @is_bucket(bucket_anciennete) GROUP BY 1
