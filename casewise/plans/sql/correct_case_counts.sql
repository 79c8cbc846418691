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
replay(clinic_id, y, m, k, rn, v, alive, spelling) AS (
  SELECT c.clinic_id, c.y, c.m, c.k, 0, coalesce(b.x0, 0), b.tid IS NOT NULL, NULL::VARCHAR
  FROM cells c LEFT JOIN base b USING (clinic_id, y, m, k)
  UNION ALL
  SELECT r.clinic_id, r.y, r.m, r.k, s.rn,
         CASE WHEN s.d > 0 THEN r.v + 1 WHEN r.alive THEN greatest(0, r.v - 1) ELSE r.v END,
         r.alive OR s.d > 0,
         CASE WHEN r.alive OR s.d < 0 THEN r.spelling ELSE s.sp END
  FROM replay r JOIN steps s ON s.clinic_id = r.clinic_id AND s.y = r.y AND s.m = r.m AND s.k = r.k AND s.rn = r.rn + 1),
final AS (SELECT clinic_id, y, m, k, arg_max(v, rn) AS v, arg_max(alive, rn) AS alive,
                 max(spelling) FILTER (WHERE spelling IS NOT NULL) AS spelling FROM replay GROUP BY 1, 2, 3, 4),
bumps AS (SELECT b.tid, f.v FROM final f JOIN base b USING (clinic_id, y, m, k))
SELECT d.id, d.clinic_id, d.year, d.month, d.month_num, d.weather, d.disease, coalesce(bu.v, d.cases)::BIGINT AS cases
FROM disease_counts d LEFT JOIN bumps bu ON bu.tid = d.id
UNION ALL
SELECT NULL::BIGINT, f.clinic_id, f.y, monthname(make_date(2000, f.m, 1)), f.m,
       CASE WHEN f.m BETWEEN 6 AND 11 THEN 'Rainy' ELSE 'Sunny' END, f.spelling, f.v::BIGINT
FROM final f WHERE f.alive AND NOT EXISTS (SELECT 1 FROM base b WHERE b.clinic_id = f.clinic_id AND b.y = f.y
                                             AND b.m = f.m AND b.k = f.k)
