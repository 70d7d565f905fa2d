SELECT *, max(solde) OVER (PARTITION BY client_id ORDER BY date_mouvement, mouvement_id) AS solde_max
FROM (
    SELECT mouvement_id, client_id, date_mouvement, if(type_mouvement = 'débit', montant, -montant) AS montant_signe,
        (sum(montant_signe) OVER (PARTITION BY client_id ORDER BY date_mouvement, mouvement_id))::DECIMAL(28, 2)
            AS solde
    FROM typed_entries
    WHERE mouvement_id IS NOT NULL AND date_mouvement IS NOT NULL AND montant IS NOT NULL
        AND type_mouvement IN ('débit', 'crédit'))
