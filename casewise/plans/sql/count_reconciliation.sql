WITH s AS (SELECT clinic_id, year, month_num, rtrim(lower(disease), ' ') AS key, sum(cases)::BIGINT AS c,
                  min(disease) AS d FROM disease_counts GROUP BY 1, 2, 3, 4),
r AS (SELECT e.clinic_id, year(e.schedule_time)::INT AS year, month(e.schedule_time)::INT AS month_num,
             rtrim(lower(split_part(n.diagnosis, '|', 1)), ' ') AS key, count(*)::BIGINT AS c,
             min(split_part(n.diagnosis, '|', 1)) AS d
      FROM doctor_notes n JOIN screening_data e ON e.id = n.screening_id
      WHERE n.diagnosis IS NOT NULL AND e.schedule_time IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT coalesce(s.clinic_id, r.clinic_id) AS clinic_id, coalesce(s.year, r.year) AS year,
       coalesce(s.month_num, r.month_num) AS month_num, coalesce(s.key, r.key) AS key,
       coalesce(s.d, r.d) AS disease, coalesce(s.c, 0) AS stored_cases, coalesce(r.c, 0) AS rebuilt_cases,
       coalesce(r.c, 0) - coalesce(s.c, 0) AS difference
FROM s FULL OUTER JOIN r ON s.clinic_id = r.clinic_id AND s.year = r.year AND s.month_num = r.month_num AND s.key = r.key
