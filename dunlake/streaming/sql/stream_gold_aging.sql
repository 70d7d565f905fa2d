SELECT * EXCLUDE (eventdate) FROM gold_aging
