SELECT client_id, niveau, snapshot_date AS first_eventdate, days_late AS jours_retard
FROM (SELECT client_id, snapshot_date, @as_int(jours_retard) AS days_late FROM versions_impayes)
JOIN (VALUES ('ELEVE', 180), ('CRITIQUE', 360)) AS levels (niveau, threshold) ON days_late > threshold
QUALIFY row_number() OVER (PARTITION BY client_id, niveau ORDER BY snapshot_date, days_late DESC) = 1
