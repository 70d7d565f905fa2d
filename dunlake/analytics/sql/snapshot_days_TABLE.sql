SELECT eventdate AS snapshot_date, lead(eventdate) OVER (ORDER BY eventdate) AS next_day
FROM bronze_$table GROUP BY eventdate
