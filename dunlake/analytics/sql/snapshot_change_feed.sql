SELECT coalesce(later.snapshot_date, earlier.next_day) AS eventdate,
    coalesce(later.facture_id, earlier.facture_id) AS facture_id,
    CASE WHEN earlier.facture_id IS NULL THEN 'insert' WHEN later.facture_id IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    earlier.record_id AS old_record_id, later.record_id AS new_record_id,
    earlier.montant_total AS old_montant_total, later.montant_total AS new_montant_total
FROM (FROM daily_factures JOIN snapshot_days_factures USING (snapshot_date) WHERE next_day IS NOT NULL) AS earlier
FULL JOIN daily_factures AS later ON later.facture_id = earlier.facture_id AND later.snapshot_date = earlier.next_day
WHERE earlier.record_id IS DISTINCT FROM later.record_id
