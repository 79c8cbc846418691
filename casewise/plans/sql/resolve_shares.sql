WITH t AS (SELECT clinic_id, month_num, regexp_replace(disease, '^\s+|\s+$', '', 'g') AS disease, sum(cases) AS w FROM disease_counts GROUP BY ALL),
mt AS (SELECT *, sum(w) OVER (PARTITION BY clinic_id, month_num) AS s FROM t),
g AS (SELECT clinic_id, regexp_replace(disease, '^\s+|\s+$', '', 'g') AS disease, sum(cases) AS w FROM disease_counts GROUP BY ALL),
gt AS (SELECT *, sum(w) OVER (PARTITION BY clinic_id) AS s FROM g),
grid AS (SELECT DISTINCT clinic_id, unnest(range(1, 13))::INT AS month_num FROM disease_counts),
has AS (SELECT DISTINCT clinic_id, month_num FROM mt WHERE s > 0)
SELECT clinic_id, month_num, 'month' AS tier, disease, w / s AS share FROM mt WHERE s > 0
UNION ALL
SELECT grid.clinic_id, grid.month_num, 'global', gt.disease, gt.w / gt.s FROM grid
JOIN gt ON gt.clinic_id = grid.clinic_id AND gt.s > 0
WHERE NOT EXISTS (SELECT 1 FROM has WHERE has.clinic_id = grid.clinic_id AND has.month_num = grid.month_num)
