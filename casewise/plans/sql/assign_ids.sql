WITH built AS (
  SELECT e.clinic_id, year(e.schedule_time)::INT AS year, month(e.schedule_time)::INT AS month_num,
         rtrim(lower(split_part(n.diagnosis, '|', 1)), ' ') AS k, min(split_part(n.diagnosis, '|', 1)) AS disease,
         count(*)::BIGINT AS inc
  FROM doctor_notes n JOIN screening_data e ON e.id = n.screening_id
  WHERE n.diagnosis IS NOT NULL AND e.schedule_time IS NOT NULL GROUP BY 1, 2, 3, 4),
new AS (SELECT * FROM built b WHERE NOT EXISTS (
  SELECT 1 FROM disease_counts d WHERE d.clinic_id = b.clinic_id AND d.year = b.year AND d.month_num = b.month_num
    AND rtrim(lower(d.disease), ' ') = b.k))
SELECT ((SELECT max(id) FROM disease_counts) + row_number() OVER (ORDER BY clinic_id, year, month_num, disease))::BIGINT AS id,
       clinic_id, year, monthname(make_date(2000, month_num, 1)) AS month, month_num,
       CASE WHEN month_num BETWEEN 6 AND 11 THEN 'Rainy' ELSE 'Sunny' END AS weather, disease, inc AS cases
FROM new
