SELECT id_client FROM gold_recouvrement
WHERE statut_recouvrement = 'résilié' AND montant_impaye_total = 0 AND montant_dette_total = 0
