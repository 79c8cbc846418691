WITH r AS (SELECT DISTINCT clinic_id, year, month_num, weather FROM disease_counts),
l AS (SELECT clinic_id, list_sort(list(DISTINCT weather)) AS labels FROM disease_counts GROUP BY clinic_id)
SELECT r.clinic_id, r.year, r.month_num, r.weather, l.labels,
       list_transform(l.labels, lambda x: CASE WHEN x = r.weather THEN 1.0 ELSE 0.0 END::DOUBLE) AS flags
FROM r JOIN l USING (clinic_id)
