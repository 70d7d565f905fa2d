SELECT *, count(*) AS nb_rows FROM row_fates_all GROUP BY ALL
