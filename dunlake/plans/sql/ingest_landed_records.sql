SELECT eventdate, * EXCLUDE (eventdate, landed_at) FROM landed_as_bronze_factures
