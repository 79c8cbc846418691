-- State of every note on every day that touches it, compared with the day before.
WITH c AS (SELECT DISTINCT seq, op, note_id, screening_id, new_diagnosis, changed_at::TIMESTAMP::DATE AS day FROM diagnosis_changes),
s AS (SELECT DISTINCT seq, screening_id, new_time, changed_at::TIMESTAMP::DATE AS day FROM schedule_changes),
n AS (
  SELECT id, screening_id, created_at::TIMESTAMP::DATE AS since, diagnosis FROM doctor_notes
  UNION ALL
  SELECT note_id, arg_min(screening_id, seq), arg_min(day, seq), NULL FROM c
  WHERE op = 'insert' AND note_id NOT IN (SELECT id FROM doctor_notes) GROUP BY note_id),
days AS (
  SELECT id, since AS day FROM n
  UNION SELECT id, greatest(since, day) FROM n JOIN c ON c.note_id = id
  UNION SELECT id, greatest(since, day) FROM n JOIN s USING (screening_id)),
diagnoses AS (
  SELECT d.id, d.day, list({'v': new_diagnosis} ORDER BY seq DESC)[1] AS last
  FROM days d JOIN c ON c.note_id = d.id AND c.day <= d.day GROUP BY ALL),
times AS (
  SELECT d.id, d.day, list({'v': new_time} ORDER BY seq DESC)[1] AS last
  FROM days d JOIN n USING (id) JOIN s ON s.screening_id = n.screening_id AND s.day <= d.day GROUP BY d.id, d.day),
states AS (
  SELECT id, day, clinic_id,
         CASE WHEN g.last IS NULL THEN n.diagnosis ELSE g.last.v END AS diagnosis,
         CASE WHEN t.last IS NULL THEN e.schedule_time ELSE t.last.v END AS visit
  FROM days JOIN n USING (id) JOIN screening_data e ON e.id = n.screening_id
  LEFT JOIN diagnoses g USING (id, day) LEFT JOIN times t USING (id, day)),
cells AS (
  SELECT id, day, CASE WHEN diagnosis IS NOT NULL AND visit IS NOT NULL THEN
    {'clinic_id': clinic_id, 'year': year(visit)::INT, 'month_num': month(visit)::INT, 'disease_key': rtrim(lower(split_part(diagnosis, '|', 1)), ' ')} END AS cell
  FROM states),
steps AS (
  SELECT day, cell, 1 AS n FROM cells
  UNION ALL SELECT day, lag(cell) OVER (PARTITION BY id ORDER BY day), -1 FROM cells),
daily AS (SELECT cell, day, sum(n) AS n FROM steps WHERE cell IS NOT NULL GROUP BY ALL HAVING sum(n) <> 0)
SELECT cell.clinic_id, cell.year, cell.month_num, cell.disease_key, day AS as_of, (sum(n) OVER (PARTITION BY cell ORDER BY day))::BIGINT AS cases
FROM daily
