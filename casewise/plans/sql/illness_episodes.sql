WITH n AS (
  SELECT n.id, clinic_id, coalesce('u' || user_id, 's' || e.id) AS patient, e.schedule_time AS visit, rtrim(lower(split_part(diagnosis, '|', 1)), ' ') AS disease_key
  FROM doctor_notes n JOIN screening_data e ON e.id = n.screening_id WHERE diagnosis IS NOT NULL AND e.schedule_time IS NOT NULL),
marked AS (SELECT *, coalesce(visit - lag(visit) OVER (PARTITION BY patient, disease_key ORDER BY visit, id) > INTERVAL 720 HOURS, true) AS begins FROM n)
SELECT clinic_id, year(visit)::INT AS year, month(visit)::INT AS month_num, disease_key, count(*)::BIGINT AS notes,
       count(*) FILTER (begins)::BIGINT AS episodes, count(DISTINCT patient)::BIGINT AS patients
FROM marked GROUP BY ALL
