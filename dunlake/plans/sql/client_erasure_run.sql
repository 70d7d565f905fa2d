SELECT *, (SELECT count(*) FROM erased_clients) AS nb_clients_erased FROM (
    FROM erasure_counts_all
    UNION ALL SELECT table_name, nb_rows, CASE table_name
        WHEN 'gold_recouvrement' THEN (SELECT count(*) FROM spared_clients)
        WHEN 'gold_relances' THEN (SELECT count(DISTINCT client_id) FROM spared_relances)
        WHEN 'gold_litiges' THEN (SELECT count(DISTINCT client_id) FROM spared_litiges)
        WHEN 'gold_contrats' THEN (SELECT count(DISTINCT client_id) FROM spared_contrats)
        WHEN 'gold_aging'
            THEN (SELECT count(DISTINCT bucket_anciennete) FROM spared_impayes WHERE @is_bucket(bucket_anciennete))
        WHEN 'gold_agence_performance' THEN (SELECT count(DISTINCT agence_recouvrement)
            FROM spared_dossiers_recouvrement WHERE @is_agency(agence_recouvrement))
        ELSE 1 END
    FROM gold_run)
