WITH t AS (SELECT clinic_id, year, month, month_num, weather, sum(cases)::BIGINT AS total_cases
           FROM disease_counts GROUP BY ALL),
s AS (SELECT *, row_number() OVER (PARTITION BY clinic_id ORDER BY year, month_num, month, weather) AS rn FROM t), g AS (
WITH l AS (SELECT clinic_id, (max(year * 100 + month_num) // 100)::INT AS ly,
                  (max(year * 100 + month_num) % 100)::INT AS lm FROM disease_counts GROUP BY clinic_id),
g AS (SELECT clinic_id, unnest(range(CASE WHEN lm = 12 THEN (ly + 1) * 12 ELSE ly * 12 + lm - 1 END,
                                     (ly + 1) * 12 + 12)) AS idx FROM l),
m AS (SELECT clinic_id, idx, (idx // 12)::INT AS y, (idx % 12 + 1)::INT AS mn FROM g)
SELECT clinic_id, row_number() OVER (PARTITION BY clinic_id ORDER BY idx)::INT AS step, y AS year,
       monthname(make_date(2000, mn, 1)) AS month, mn AS month_num, CASE WHEN mn BETWEEN 3 AND 5 THEN 'Hot' WHEN mn BETWEEN 6 AND 11 THEN 'Rainy' ELSE 'Cold' END AS weather FROM m
)
SELECT clinic_id, row_number() OVER (PARTITION BY clinic_id ORDER BY block, step, year, month_num, month, weather)::INT AS position,
       phase, step, year, month, month_num, weather, total_cases
FROM (SELECT clinic_id, 0 AS block, 'history' AS phase, 0 AS step, year, month, month_num, weather, total_cases FROM s
      UNION ALL
      SELECT clinic_id, 1, 'future', step, year, month, month_num, weather, NULL::BIGINT FROM g)
