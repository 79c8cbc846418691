WITH t AS (SELECT clinic_id, year, month, month_num, weather, sum(cases)::BIGINT AS total_cases
           FROM disease_counts GROUP BY ALL)
SELECT *, avg(total_cases) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS roll3,
       avg(total_cases) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS roll6,
       avg(total_cases) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS roll12
FROM t WINDOW w AS (PARTITION BY clinic_id ORDER BY year, month_num, month, weather)
