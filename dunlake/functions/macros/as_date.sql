CASE WHEN regexp_full_match($x, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}') AND NOT contains($x, '0000')
    THEN CAST(try_strptime($x, ['%Y-%m-%d', '%d/%m/%Y']) AS DATE) END
