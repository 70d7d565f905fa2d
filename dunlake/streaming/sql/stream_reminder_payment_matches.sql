SELECT DISTINCT relance_id, paiement_id, facture_id, date_relance, date_paiement,
    (date_paiement - date_relance)::INTEGER AS delai_jours
FROM (SELECT relance_id, facture_id, @as_date(date_relance) AS date_relance FROM versions_relances)
JOIN (SELECT paiement_id, facture_id, @as_date(date_paiement) AS date_paiement FROM versions_paiements)
    USING (facture_id)
WHERE relance_id IS NOT NULL AND paiement_id IS NOT NULL AND delai_jours BETWEEN 0 AND 14
