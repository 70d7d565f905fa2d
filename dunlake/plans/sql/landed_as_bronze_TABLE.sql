SELECT $from_json, eventdate, landed_at FROM landed_records WHERE table_name = '$table'
