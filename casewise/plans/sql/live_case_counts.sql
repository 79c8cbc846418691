WITH c AS (SELECT DISTINCT seq, op, note_id, screening_id, new_diagnosis FROM diagnosis_changes),
s AS (SELECT DISTINCT seq, screening_id, new_time FROM schedule_changes),
notes AS (
  SELECT id, screening_id, diagnosis FROM doctor_notes
  UNION ALL
  SELECT note_id, arg_min(screening_id, seq), NULL FROM c WHERE op = 'insert' AND note_id NOT IN (SELECT id FROM doctor_notes) GROUP BY note_id),
latest AS (
  SELECT id, n.screening_id, CASE WHEN count(seq) = 0 THEN any_value(diagnosis) ELSE (list({'v': new_diagnosis} ORDER BY seq DESC))[1].v END AS diagnosis
  FROM notes n LEFT JOIN c ON c.note_id = n.id GROUP BY id, n.screening_id),
encounters AS (
  SELECT e.id, e.clinic_id, CASE WHEN count(seq) = 0 THEN any_value(e.schedule_time) ELSE (list({'v': new_time} ORDER BY seq DESC))[1].v END AS visit
  FROM screening_data e LEFT JOIN s ON s.screening_id = e.id GROUP BY e.id, e.clinic_id),
new AS (
  SELECT clinic_id, year(visit)::INT AS year, month(visit)::INT AS month_num, rtrim(lower(split_part(diagnosis, '|', 1)), ' ') AS disease_key,
         min(split_part(diagnosis, '|', 1)) AS disease, count(*)::BIGINT AS cases
  FROM latest n JOIN encounters e ON e.id = n.screening_id WHERE diagnosis IS NOT NULL AND visit IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT clinic_id, year, monthname(make_date(2000, month_num, 1)) AS month, month_num,
       CASE WHEN month_num BETWEEN 6 AND 11 THEN 'Rainy' ELSE 'Sunny' END AS weather, disease, cases FROM new
