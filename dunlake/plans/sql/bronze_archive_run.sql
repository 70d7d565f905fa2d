SELECT table_name, eventdate, count(*) AS nb_records, max(landed_at) AS last_landed_at
FROM landed_records
WHERE table_name IN ('clients', 'factures', 'paiements', 'contrats', 'impayes', 'relances', 'dossiers_recouvrement',
    'litiges', 'suspensions_ligne', 'echeanciers', 'mouvements_financiers')
GROUP BY table_name, eventdate
