FROM (SELECT * REPLACE (@as_date(date_relance) AS date_relance) FROM current_relances)
WHERE relance_id IS NOT NULL AND date_relance IS NOT NULL
