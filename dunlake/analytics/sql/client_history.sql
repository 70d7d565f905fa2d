SELECT client_id, (row_number() OVER by_day)::INTEGER AS version_number, segment, statut_client, score_risque,
    snapshot_date AS valid_from, lead(snapshot_date) OVER by_day AS valid_to, valid_to IS NULL AS is_current
FROM (
    FROM daily_clients
    QUALIFY [segment, statut_client, score_risque] IS DISTINCT FROM
        lag([segment, statut_client, score_risque]) OVER (PARTITION BY client_id ORDER BY snapshot_date))
WINDOW by_day AS (PARTITION BY client_id ORDER BY snapshot_date)
