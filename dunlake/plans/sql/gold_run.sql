SELECT *, '2025-08-01' AS eventdate FROM (
    SELECT 'gold_recouvrement' AS table_name, 'categorie_client' AS partition_column, count(*) AS nb_rows,
        count(DISTINCT [categorie_client]) AS nb_partitions FROM gold_recouvrement
    UNION ALL SELECT 'gold_relances', 'efficacite_categorie', count(*), count(DISTINCT efficacite_categorie)
        FROM gold_relances
    UNION ALL SELECT 'gold_litiges', 'a_litige_actif', count(*), count(DISTINCT a_litige_actif) FROM gold_litiges
    UNION ALL SELECT 'gold_contrats', 'statut_global', count(*), count(DISTINCT statut_global) FROM gold_contrats
    UNION ALL SELECT 'gold_aging', 'bucket_anciennete', count(*), count(DISTINCT bucket_anciennete) FROM gold_aging
    UNION ALL SELECT 'gold_agence_performance', NULL, count(*), 0 FROM gold_agence_performance
    UNION ALL SELECT 'gold_kpis_globaux', NULL, count(*), 0 FROM gold_kpis_globaux)
