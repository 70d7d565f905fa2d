SELECT *, @percentage(montant_recouvre, montant_du) AS taux_recouvrement
FROM (
    SELECT grouped_by, if(grouped_by IN ('both', 'segment'), categorie_client, NULL) AS categorie_client,
        if(grouped_by IN ('both', 'risk'), niveau_risque_calcule, NULL) AS niveau_risque_calcule,
        count(*) AS nb_clients, sum(montant_du) AS montant_du, sum(montant_recouvre) AS montant_recouvre,
        sum(montant_impaye_total) AS montant_impaye_total
    FROM (SELECT *, unnest(['both', 'segment', 'risk', 'total']) AS grouped_by FROM gold_recouvrement)
    GROUP BY 1, 2, 3)
