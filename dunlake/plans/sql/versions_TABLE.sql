SELECT *, md5(concat_ws('||', $hashed)) AS record_id
FROM cleaned_$table
WHERE client_id NOT IN ('999999', '9999999')
