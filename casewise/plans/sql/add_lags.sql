WITH t AS (SELECT clinic_id, year, month, month_num, weather, sum(cases)::BIGINT AS total_cases
           FROM disease_counts GROUP BY ALL)
SELECT *, lag(total_cases, 1) OVER w AS lag_1, lag(total_cases, 2) OVER w AS lag_2,
       lag(total_cases, 3) OVER w AS lag_3, lag(total_cases, 6) OVER w AS lag_6
FROM t WINDOW w AS (PARTITION BY clinic_id ORDER BY year, month_num, month, weather)
