SELECT client_id AS id_client, count(litige_id) AS nb_litiges_total,
    count(*) FILTER (statut_litige = 'ouvert') AS nb_litiges_ouverts,
    count(*) FILTER (statut_litige = 'en cours') AS nb_litiges_en_cours,
    count(*) FILTER (statut_litige = 'clôturé') AS nb_litiges_clotures,
    '2025-08-01' AS eventdate, if(nb_litiges_ouverts + nb_litiges_en_cours > 0, 'OUI', 'NON') AS a_litige_actif
FROM current_litiges GROUP BY client_id
