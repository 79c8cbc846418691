WITH y AS (SELECT clinic_id, year, disease, sum(cases)::BIGINT AS cases, min(month_num) AS fm
           FROM disease_counts GROUP BY ALL),
z AS (SELECT * FROM y WHERE year = (SELECT max(year) FROM disease_counts d WHERE d.clinic_id = y.clinic_id))
SELECT clinic_id, year, disease, cases,
       row_number() OVER (PARTITION BY clinic_id ORDER BY fm, disease)::INT AS position FROM z
