WITH t AS (SELECT clinic_id, year, month, month_num, weather, sum(cases)::BIGINT AS total_cases
           FROM disease_counts GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY clinic_id ORDER BY year, month_num, month, weather)::INT AS step FROM t
