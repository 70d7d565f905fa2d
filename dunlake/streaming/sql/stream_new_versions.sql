SELECT DISTINCT * EXCLUDE (snapshot_date, landed_at) FROM versions_contrats
