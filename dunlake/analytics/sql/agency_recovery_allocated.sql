SELECT if(@is_agency(agence_recouvrement), agence_recouvrement, 'AUTRE') AS agence_recouvrement,
    count(*) AS nb_dossiers,
    sum(debt)::DECIMAL(28, 2) AS montant_dette_total, sum(portion) AS montant_alloue
FROM (
    SELECT *, coalesce(montant_recouvre, 0)::DOUBLE * debt / sum(debt) OVER (PARTITION BY client_id) AS portion
    FROM (SELECT *, @as_amount(montant_total_dette) AS debt FROM current_dossiers_recouvrement)
    LEFT JOIN gold_recouvrement ON id_client = client_id WHERE debt > 0)
GROUP BY 1
