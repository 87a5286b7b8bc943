SELECT * FROM {staged_readings} WHERE record_date BETWEEN DATE '2025-01-16' AND DATE '2025-02-15'
