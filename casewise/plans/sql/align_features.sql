WITH nsf AS (
WITH t AS (SELECT clinic_id, year, month, month_num, weather, sum(cases)::BIGINT AS total_cases
           FROM disease_counts GROUP BY ALL),
s AS (SELECT *, row_number() OVER (PARTITION BY clinic_id ORDER BY year, month_num, month, weather) AS rn FROM t),
last AS (SELECT clinic_id, max(rn) AS m, (max(year * 12 + month_num - 1) + 1) AS idx FROM s GROUP BY clinic_id),
v AS (SELECT s.clinic_id, s.total_cases::DOUBLE AS v, l.m - s.rn + 1 AS back FROM s JOIN last l USING (clinic_id))
SELECT l.clinic_id, l.m AS n_months, (l.idx % 12 + 1)::INT AS mn,
       sin(2 * pi() * (l.idx % 12) / 12) AS m_sin, cos(2 * pi() * (l.idx % 12) / 12) AS m_cos,
       max(v) FILTER (WHERE back = 1) AS lag_1, max(v) FILTER (WHERE back = 2) AS lag_2,
       max(v) FILTER (WHERE back = 3) AS lag_3, max(v) FILTER (WHERE back = 6) AS lag_6,
       avg(v) FILTER (WHERE back <= 2) AS roll3, avg(v) FILTER (WHERE back <= 5) AS roll6,
       avg(v) FILTER (WHERE back <= 11) AS roll12
FROM last l JOIN v USING (clinic_id) GROUP BY l.clinic_id, l.m, l.idx),
labels AS (SELECT clinic_id, list_sort(list(DISTINCT weather)) AS lab FROM disease_counts GROUP BY clinic_id),
named AS (SELECT n.*, ['m_sin', 'm_cos', 'lag_1', 'lag_2', 'lag_3', 'lag_6', 'roll3', 'roll6', 'roll12']
                 || list_transform(l.lab, lambda x: 'weather_' || x) AS feature_names,
                 'weather_' || CASE WHEN mn BETWEEN 3 AND 5 THEN 'Hot' WHEN mn BETWEEN 6 AND 11 THEN 'Rainy' ELSE 'Cold' END AS own
          FROM nsf n JOIN labels l USING (clinic_id) WHERE n.n_months - 6 >= 6)
SELECT clinic_id, feature_names,
       list_transform(feature_names, lambda f: CASE f WHEN 'm_sin' THEN m_sin WHEN 'm_cos' THEN m_cos
         WHEN 'lag_1' THEN lag_1 WHEN 'lag_2' THEN lag_2 WHEN 'lag_3' THEN lag_3 WHEN 'lag_6' THEN lag_6
         WHEN 'roll3' THEN roll3 WHEN 'roll6' THEN roll6 WHEN 'roll12' THEN roll12
         ELSE CASE WHEN f = own THEN 1.0 ELSE 0.0 END END) AS "values"
FROM named
