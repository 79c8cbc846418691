WITH y AS (SELECT clinic_id, year, disease, sum(cases)::BIGINT AS cases, min(month_num) AS fm
           FROM disease_counts GROUP BY ALL)
SELECT clinic_id, year, disease, cases,
       row_number() OVER (PARTITION BY clinic_id, year ORDER BY fm, disease)::INT AS position FROM y
