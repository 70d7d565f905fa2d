SELECT id_client, categorie_client, montant_impaye_total, taux_recouvrement, niveau_risque_calcule,
    coalesce(nb_relances_total, 0) AS nb_relances_total, efficacite_categorie,
    coalesce(nb_litiges_total, 0) AS nb_litiges_total, coalesce(a_litige_actif, 'NON') AS a_litige_actif,
    coalesce(nb_contrats_total, 0) AS nb_contrats_total, statut_global
FROM gold_recouvrement LEFT JOIN gold_relances USING (id_client) LEFT JOIN gold_litiges USING (id_client)
LEFT JOIN gold_contrats USING (id_client)
