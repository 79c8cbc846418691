WITH t AS (SELECT clinic_id, year, month, month_num, weather, sum(cases)::BIGINT AS total_cases
           FROM disease_counts GROUP BY ALL),
s AS (SELECT *, row_number() OVER (PARTITION BY clinic_id ORDER BY year, month_num, month, weather) AS rn FROM t),
labels AS (SELECT clinic_id, list_sort(list(DISTINCT weather)) AS weather_labels FROM t GROUP BY clinic_id),
f AS (SELECT s.*, sin(2 * pi() * (month_num - 1) / 12) AS m_sin, cos(2 * pi() * (month_num - 1) / 12) AS m_cos,
        (lag(total_cases, 1) OVER w)::DOUBLE AS lag_1, (lag(total_cases, 2) OVER w)::DOUBLE AS lag_2,
        (lag(total_cases, 3) OVER w)::DOUBLE AS lag_3, (lag(total_cases, 6) OVER w)::DOUBLE AS lag_6,
        avg(total_cases) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS roll3,
        avg(total_cases) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS roll6,
        avg(total_cases) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS roll12
      FROM s WINDOW w AS (PARTITION BY clinic_id ORDER BY rn))
SELECT f.clinic_id, year, month, month_num, weather, total_cases, m_sin, m_cos, lag_1, lag_2, lag_3, lag_6,
       roll3, roll6, roll12, l.weather_labels,
       list_transform(l.weather_labels, lambda x: CASE WHEN x = f.weather THEN 1.0 ELSE 0.0 END::DOUBLE) AS weather_flags
FROM f JOIN labels l USING (clinic_id) WHERE lag_6 IS NOT NULL
