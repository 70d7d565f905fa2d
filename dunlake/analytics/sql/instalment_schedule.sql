WITH plans AS (
    SELECT echeancier_id, client_id, @as_date(date_debut) AS first_due, @as_int(nb_echeances) AS parts,
        (@as_amount(montant)::DECIMAL(30, 2) * 100)::BIGINT AS cents
    FROM current_echeanciers
), instalments AS (
    SELECT *, cents // parts + if(numero = parts, cents % parts, 0) AS due
    FROM (SELECT *, unnest(range(1, parts + 1))::INTEGER AS numero FROM plans
        WHERE echeancier_id IS NOT NULL AND first_due IS NOT NULL AND cents > 0 AND parts BETWEEN 1 AND 120)
)
SELECT echeancier_id, numero, client_id, (first_due + to_months(numero - 1))::DATE AS date_echeance,
    (0.01 * due)::DECIMAL(18, 2) AS montant_echeance,
    (0.01 * (cents - sum(due) OVER (PARTITION BY echeancier_id ORDER BY numero))::BIGINT)::DECIMAL(18, 2) AS reste_apres
FROM instalments
