SELECT next_day AS eventdate, earlier.agence_recouvrement AS from_agence, later.agence_recouvrement AS to_agence,
    count(*) AS nb_dossiers, coalesce(sum(@as_amount(later.montant_total_dette)), 0)::DECIMAL(28, 2) AS montant_dette
FROM daily_dossiers_recouvrement AS earlier JOIN snapshot_days_dossiers_recouvrement USING (snapshot_date)
JOIN daily_dossiers_recouvrement AS later ON later.dossier_id = earlier.dossier_id AND later.snapshot_date = next_day
WHERE @is_agency(from_agence) AND @is_agency(to_agence) AND from_agence != to_agence GROUP BY 1, 2, 3
