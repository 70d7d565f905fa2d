[CASE WHEN upper(bare) NOT IN ('', 'NULL', 'N/A', 'NA', 'NONE', '-', 'UNDEFINED')
    THEN regexp_replace(bare, ' +', ' ', 'g') END
 FOR bare IN [trim(regexp_replace(trim(@repair($x), ' '), '[#@!]+(\r\n|[\n\r\x85\x{2028}\x{2029}])?\z', '\1'), ' ')]][1]
