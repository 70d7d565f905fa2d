SELECT *, if(regexp_matches(column_name, 'statut|email|categorie|segment|type|genre|etat|mode'), lower(tidy), tidy)
    AS clean_value
FROM (SELECT *, @clean(raw_value) AS tidy, @repair(raw_value) AS repaired FROM raw_cells_all)
