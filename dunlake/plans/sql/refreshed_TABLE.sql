-- Silver from the archive and the newly landed records together.
SELECT * FROM (SELECT $cleaned, eventdate, landed_at FROM (FROM bronze_$table UNION ALL FROM landed_as_bronze_$table))
WHERE client_id NOT IN ('999999', '9999999')
QUALIFY row_number() OVER (PARTITION BY $key ORDER BY eventdate DESC, landed_at DESC, md5(concat_ws('||', $hashed))) = 1
