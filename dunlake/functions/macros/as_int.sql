CASE WHEN regexp_full_match($x, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)[\s\v]*')
    THEN try_cast(regexp_replace($x, '(?s)\A[\s\v]*([+-]?)(\d*).*', '\10\2') AS INTEGER) END
