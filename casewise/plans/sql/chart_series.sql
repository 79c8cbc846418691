WITH m AS (SELECT clinic_id, year, month_num, sum(cases)::BIGINT AS v FROM disease_counts GROUP BY ALL)
SELECT clinic_id, list(printf('%04d-%02d', year, month_num) ORDER BY year, month_num) AS labels,
       list(v ORDER BY year, month_num) AS "values" FROM m GROUP BY clinic_id
