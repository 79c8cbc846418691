WITH RECURSIVE
ch AS (SELECT DISTINCT seq, op, screening_id, old_diagnosis, new_diagnosis FROM diagnosis_changes),
e AS (SELECT ch.*, s.clinic_id, year(s.schedule_time)::INT AS y, month(s.schedule_time)::INT AS m,
             split_part(old_diagnosis, '|', 1) AS od, split_part(new_diagnosis, '|', 1) AS nd
      FROM ch JOIN screening_data s ON s.id = ch.screening_id WHERE s.schedule_time IS NOT NULL),
ev AS (
  SELECT clinic_id, y, m, rtrim(lower(nd), ' ') AS k, nd AS sp, seq, 1 AS d FROM e
  WHERE op = 'insert' AND new_diagnosis IS NOT NULL
  UNION ALL
  SELECT clinic_id, y, m, rtrim(lower(od), ' '), od, seq, -1 FROM e
  WHERE op = 'update' AND old_diagnosis IS NOT NULL AND new_diagnosis IS NOT NULL
    AND rtrim(lower(od), ' ') <> rtrim(lower(nd), ' ')
  UNION ALL
  SELECT clinic_id, y, m, rtrim(lower(nd), ' '), nd, seq, 1 FROM e
  WHERE op = 'update' AND old_diagnosis IS NOT NULL AND new_diagnosis IS NOT NULL
    AND rtrim(lower(od), ' ') <> rtrim(lower(nd), ' ')),
base AS (SELECT clinic_id, year AS y, month_num AS m, rtrim(lower(disease), ' ') AS k, min(id) AS tid,
                arg_min(cases, id) AS x0 FROM disease_counts GROUP BY 1, 2, 3, 4),
cells AS (SELECT DISTINCT clinic_id, y, m, k FROM ev),
steps AS (SELECT clinic_id, y, m, k, d, sp, row_number() OVER (PARTITION BY clinic_id, y, m, k ORDER BY seq) AS rn FROM ev),
-- replay every cell's events one by one; a missing cell exists only after an increment
replay(clinic_id, y, m, k, rn, v, alive, floored) AS (
  SELECT c.clinic_id, c.y, c.m, c.k, 0, coalesce(b.x0, 0), b.tid IS NOT NULL, 0
  FROM cells c LEFT JOIN base b USING (clinic_id, y, m, k)
  UNION ALL
  SELECT r.clinic_id, r.y, r.m, r.k, s.rn,
         CASE WHEN s.d > 0 THEN r.v + 1 WHEN r.alive THEN greatest(0, r.v - 1) ELSE r.v END,
         r.alive OR s.d > 0,
         r.floored + CASE WHEN s.d < 0 AND (NOT r.alive OR r.v = 0) THEN 1 ELSE 0 END
  FROM replay r JOIN steps s ON s.clinic_id = r.clinic_id AND s.y = r.y AND s.m = r.m AND s.k = r.k AND s.rn = r.rn + 1),
final AS (SELECT clinic_id, y, m, k, arg_max(v, rn) AS v, arg_max(alive, rn) AS alive,
                 max(floored) AS floored FROM replay GROUP BY 1, 2, 3, 4),
bumps AS (SELECT b.tid, f.v FROM final f JOIN base b USING (clinic_id, y, m, k)),
replayed AS (
  SELECT d.clinic_id, d.year AS y, d.month_num AS m, rtrim(lower(d.disease), ' ') AS k, coalesce(bu.v, d.cases) AS replayed, 0 AS recounted, 0 AS floored
  FROM disease_counts d LEFT JOIN bumps bu ON bu.tid = d.id
  UNION ALL
  SELECT clinic_id, y, m, k, CASE WHEN (clinic_id, y, m, k) IN (SELECT (clinic_id, y, m, k) FROM base) THEN 0 ELSE v END, 0, floored
  FROM final WHERE alive OR floored > 0),
last AS (SELECT note_id, arg_min(screening_id, seq) FILTER (WHERE op = 'insert') AS screening_id, count(*) FILTER (WHERE op = 'insert') AS inserts,
                max(seq) AS seq FROM diagnosis_changes GROUP BY 1),
diagnoses AS (SELECT DISTINCT last.note_id, last.screening_id, last.inserts, c.new_diagnosis FROM last JOIN diagnosis_changes c USING (note_id, seq)),
notes AS (
  SELECT n.screening_id, CASE WHEN d.note_id IS NULL THEN n.diagnosis ELSE d.new_diagnosis END AS diagnosis
  FROM doctor_notes n LEFT JOIN diagnoses d ON d.note_id = n.id
  UNION ALL
  SELECT screening_id, new_diagnosis FROM diagnoses WHERE inserts > 0 AND note_id NOT IN (SELECT id FROM doctor_notes)),
recounted AS (
  SELECT s.clinic_id, year(s.schedule_time)::INT, month(s.schedule_time)::INT, rtrim(lower(split_part(diagnosis, '|', 1)), ' '), 0, 1, 0
  FROM notes n JOIN screening_data s ON s.id = n.screening_id WHERE s.schedule_time IS NOT NULL AND diagnosis IS NOT NULL)
SELECT clinic_id, y AS year, m AS month_num, k AS disease_key, sum(replayed)::BIGINT AS replayed_cases, sum(recounted)::BIGINT AS recounted_cases,
       sum(floored)::BIGINT AS floored, (sum(replayed) - sum(recounted))::BIGINT AS gap
FROM (SELECT * FROM replayed UNION ALL SELECT * FROM recounted) GROUP BY 1, 2, 3, 4
