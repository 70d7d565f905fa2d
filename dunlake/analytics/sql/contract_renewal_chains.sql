-- Walks down from the originals; a contract that is never reached is in or behind a loop.
WITH RECURSIVE descent AS (
    SELECT contrat_id, if(contrat_precedent_id IS NULL, 'complete', 'broken') AS ending, contrat_id AS root_contrat_id,
        0 AS nb_renewals, @as_date(date_debut) AS root_date_debut
    FROM current_contrats AS original
    WHERE NOT EXISTS (FROM current_contrats WHERE contrat_id = original.contrat_precedent_id)
    UNION ALL
    SELECT renewal.contrat_id, ending, root_contrat_id, nb_renewals + 1, root_date_debut
    FROM descent JOIN current_contrats AS renewal ON renewal.contrat_precedent_id = descent.contrat_id
)
SELECT contrat_id, coalesce(ending, 'loop') AS chain_status, root_contrat_id, nb_renewals, root_date_debut
FROM current_contrats LEFT JOIN descent USING (contrat_id) WHERE contrat_id IS NOT NULL
