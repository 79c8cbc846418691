WITH built AS (
  SELECT e.clinic_id, year(e.schedule_time)::INT AS year, month(e.schedule_time)::INT AS month_num,
         rtrim(lower(split_part(n.diagnosis, '|', 1)), ' ') AS k, min(split_part(n.diagnosis, '|', 1)) AS disease,
         count(*)::BIGINT AS inc
  FROM doctor_notes n JOIN screening_data e ON e.id = n.screening_id
  WHERE n.diagnosis IS NOT NULL AND e.schedule_time IS NOT NULL GROUP BY 1, 2, 3, 4),
tgt AS (SELECT clinic_id, year, month_num, rtrim(lower(disease), ' ') AS k, min(id) AS id FROM disease_counts GROUP BY 1, 2, 3, 4),
hit AS (SELECT t.id, b.inc FROM built b JOIN tgt t USING (clinic_id, year, month_num, k))
SELECT d.id, d.clinic_id, d.year, d.month, d.month_num, d.weather, d.disease, d.cases + coalesce(h.inc, 0) AS cases
FROM disease_counts d LEFT JOIN hit h ON h.id = d.id
UNION ALL
SELECT NULL::BIGINT, b.clinic_id, b.year, monthname(make_date(2000, b.month_num, 1)), b.month_num,
       CASE WHEN b.month_num BETWEEN 6 AND 11 THEN 'Rainy' ELSE 'Sunny' END, b.disease, b.inc
FROM built b WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE t.clinic_id = b.clinic_id AND t.year = b.year
                               AND t.month_num = b.month_num AND t.k = b.k)
