WITH t AS (SELECT clinic_id, year, month, month_num, weather, sum(cases)::BIGINT AS total_cases
           FROM disease_counts GROUP BY ALL),
s AS (SELECT *, row_number() OVER (PARTITION BY clinic_id ORDER BY year, month_num, month, weather) AS rn FROM t),
last AS (SELECT clinic_id, max(rn) AS m, (max(year * 12 + month_num - 1) + 1) AS idx FROM s GROUP BY clinic_id),
v AS (SELECT s.clinic_id, s.total_cases::DOUBLE AS v, l.m - s.rn + 1 AS back FROM s JOIN last l USING (clinic_id))
SELECT l.clinic_id, (l.idx // 12)::INT AS year, (l.idx % 12 + 1)::INT AS month_num,
       sin(2 * pi() * (l.idx % 12) / 12) AS m_sin, cos(2 * pi() * (l.idx % 12) / 12) AS m_cos,
       max(v) FILTER (WHERE back = 1) AS lag_1, max(v) FILTER (WHERE back = 2) AS lag_2,
       max(v) FILTER (WHERE back = 3) AS lag_3, max(v) FILTER (WHERE back = 6) AS lag_6,
       avg(v) FILTER (WHERE back <= 2) AS roll3, avg(v) FILTER (WHERE back <= 5) AS roll6,
       avg(v) FILTER (WHERE back <= 11) AS roll12
FROM last l JOIN v USING (clinic_id) GROUP BY l.clinic_id, l.idx
