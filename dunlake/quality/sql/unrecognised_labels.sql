SELECT column_name, label, count(*) AS nb_rows, count(DISTINCT client_id) AS nb_clients,
    sum(@as_amount(amount))::DECIMAL(28, 2) AS montant
FROM (
    SELECT 'bucket_anciennete' AS column_name, bucket_anciennete AS label, client_id, montant_impaye AS amount,
        @is_bucket(bucket_anciennete) AS known FROM current_impayes
    UNION ALL SELECT 'agence_recouvrement', agence_recouvrement, client_id, montant_total_dette,
        @is_agency(agence_recouvrement) FROM current_dossiers_recouvrement
    UNION ALL SELECT 'resultat', resultat, client_id, NULL,
        resultat IN ('paiement effectue', 'promesse de paiement', 'sans suite', 'refus') FROM current_relances
    UNION ALL SELECT 'statut_litige', statut_litige, client_id, NULL,
        statut_litige IN ('ouvert', 'en cours', 'clôturé') FROM current_litiges
    UNION ALL SELECT 'statut_contrat', statut_contrat, client_id, NULL,
        statut_contrat IN ('actif', 'résilié', 'suspendu') FROM current_contrats)
WHERE known IS NOT TRUE GROUP BY 1, 2
