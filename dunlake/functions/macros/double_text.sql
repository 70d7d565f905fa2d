-- A double as the JVM writes it: plain from 0.001 to ten million, and like 1.25E7 outside.
CASE WHEN isnan($x) THEN 'NaN'
    WHEN isinf($x) THEN if($x > 0, 'Infinity', '-Infinity')
    WHEN $x = 0 OR (abs($x) >= 0.001 AND abs($x) < 1e7) THEN CAST($x AS VARCHAR)
    ELSE regexp_replace(
        [written FOR written IN [printf('%.*e', digits, $x) FOR digits IN range(1, 17)]
            IF CAST(written AS DOUBLE) = $x][1],
        'e\+?(-?)0*', 'E\1') END
