WITH t AS (SELECT clinic_id, count(*) AS n FROM (SELECT DISTINCT clinic_id, year, month, month_num, weather
           FROM disease_counts) GROUP BY clinic_id)
SELECT clinic_id, n::INT AS n_months, greatest(0, n - 6)::INT AS n_features,
       CASE WHEN n - 6 >= 6 THEN 'eligible' ELSE 'too_short' END AS status FROM t
