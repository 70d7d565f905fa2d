CASE WHEN $x > 360 THEN 'CRITIQUE' WHEN $x > 180 THEN 'ELEVE' WHEN $x > 90 THEN 'MOYEN' WHEN $x > 30 THEN 'FAIBLE'
    ELSE 'SAIN' END
