SELECT DISTINCT clinic_id, year, month_num, printf('%04d-%02d', year, month_num) AS label FROM disease_counts
