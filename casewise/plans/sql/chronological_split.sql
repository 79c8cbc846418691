WITH t AS (SELECT clinic_id, year, month, month_num, weather, sum(cases) AS total_cases
           FROM disease_counts GROUP BY ALL),
s AS (SELECT *, row_number() OVER (PARTITION BY clinic_id ORDER BY year, month_num, month, weather) AS rn FROM t),
f AS (SELECT *, row_number() OVER (PARTITION BY clinic_id ORDER BY rn)::INT AS row,
             count(*) OVER (PARTITION BY clinic_id) AS n FROM s WHERE rn >= 7)
SELECT clinic_id, year, month, month_num, weather, row,
       CASE WHEN row <= greatest(1, floor(0.8 * n)) THEN 'train' ELSE 'test' END AS part FROM f
