SELECT categorie_client,
    (row_number() OVER (PARTITION BY categorie_client ORDER BY montant_impaye_total DESC, id_client))::INTEGER AS rang,
    id_client, montant_impaye_total, jours_retard_max, niveau_risque_calcule,
    coalesce(a_litige_actif, 'NON') AS a_litige_actif
FROM gold_recouvrement LEFT JOIN gold_litiges USING (id_client)
WHERE montant_impaye_total > 0 QUALIFY rang <= 20
