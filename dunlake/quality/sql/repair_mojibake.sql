SELECT column_name, raw_value, repaired, repaired != raw_value AS changed,
    @repair(repaired) != repaired AS still_garbled,
    copies AS nb_rows
FROM (SELECT *, @repair(raw_value) AS repaired FROM (FROM raw_cells_clients UNION ALL FROM raw_cells_litiges))
WHERE column_name IN ('nom', 'prenom', 'motif') AND raw_value IS NOT NULL
