SELECT id, clinic_id, year, month, month_num, weather, disease, cases,
       row_number() OVER (PARTITION BY clinic_id ORDER BY year, month_num, disease, id)::INT AS position
FROM disease_counts
