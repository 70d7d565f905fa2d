SELECT * EXCLUDE (snapshot_date)
FROM (
    SELECT impaye_id, client_id, facture_id, @as_amount(montant_impaye) AS montant_impaye,
        @as_int(jours_retard) AS jours_retard, snapshot_date,
        (SELECT max(date_relance) FROM dated_reminders WHERE facture_id = item.facture_id) AS derniere_relance
    FROM current_impayes AS item
    WHERE impaye_id IS NOT NULL AND snapshot_date = (SELECT max(eventdate) FROM bronze_impayes) AND NOT EXISTS (
        FROM current_litiges WHERE facture_id = item.facture_id AND statut_litige IN ('ouvert', 'en cours')))
WHERE jours_retard > 30 AND coalesce(derniere_relance < snapshot_date - 30, true)
