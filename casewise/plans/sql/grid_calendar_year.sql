WITH l AS (SELECT clinic_id, max(year) + 1 AS y FROM disease_counts GROUP BY clinic_id),
m AS (SELECT clinic_id, y::INT AS y, unnest(range(1, 13))::INT AS mn FROM l)
SELECT clinic_id, y AS year, monthname(make_date(2000, mn, 1)) AS month, mn AS month_num, CASE WHEN mn BETWEEN 3 AND 5 THEN 'Hot' WHEN mn BETWEEN 6 AND 11 THEN 'Rainy' ELSE 'Cold' END AS weather FROM m
