WITH y AS (SELECT DISTINCT clinic_id, year FROM disease_counts)
SELECT clinic_id, year, row_number() OVER (PARTITION BY clinic_id ORDER BY year)::INT AS position,
       year = max(year) OVER (PARTITION BY clinic_id) AS is_latest FROM y
