SELECT as_of_date FROM kpi_days UNION SELECT DATE '2025-03-31' UNION SELECT DATE '2025-05-31'
