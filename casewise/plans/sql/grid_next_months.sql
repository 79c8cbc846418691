WITH l AS (SELECT clinic_id, (max(year * 100 + month_num) // 100)::INT AS ly,
                  (max(year * 100 + month_num) % 100)::INT AS lm FROM disease_counts GROUP BY clinic_id),
g AS (SELECT clinic_id, unnest(range(ly * 12 + lm, ly * 12 + lm + 12)) AS idx FROM l),
m AS (SELECT clinic_id, idx, (idx // 12)::INT AS y, (idx % 12 + 1)::INT AS mn FROM g)
SELECT clinic_id, row_number() OVER (PARTITION BY clinic_id ORDER BY idx)::INT AS step, y AS year,
       monthname(make_date(2000, mn, 1)) AS month, mn AS month_num, CASE WHEN mn BETWEEN 3 AND 5 THEN 'Hot' WHEN mn BETWEEN 6 AND 11 THEN 'Rainy' ELSE 'Cold' END AS weather FROM m
