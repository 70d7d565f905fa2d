SELECT eventdate AS as_of_date FROM bronze_clients
UNION SELECT eventdate FROM bronze_factures
UNION SELECT eventdate FROM bronze_paiements
UNION SELECT eventdate FROM bronze_impayes
UNION SELECT eventdate FROM bronze_litiges
UNION SELECT eventdate FROM bronze_contrats
