WITH c AS (
  SELECT e.clinic_id, year(e.schedule_time)::INT AS year, month(e.schedule_time)::INT AS month_num,
         split_part(n.diagnosis, '|', 1) AS disease
  FROM doctor_notes n JOIN screening_data e ON e.id = n.screening_id
  WHERE n.diagnosis IS NOT NULL AND e.schedule_time IS NOT NULL)
SELECT clinic_id, year, monthname(make_date(2000, month_num, 1)) AS month, month_num,
       CASE WHEN month_num BETWEEN 6 AND 11 THEN 'Rainy' ELSE 'Sunny' END AS weather,
       min(disease) AS disease, count(*)::BIGINT AS cases
FROM c GROUP BY clinic_id, year, month_num, rtrim(lower(disease), ' ')
