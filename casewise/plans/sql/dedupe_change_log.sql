WITH d AS (SELECT seq, any_value(op) AS op, any_value(note_id) AS note_id, any_value(screening_id) AS screening_id,
                  any_value(old_diagnosis) AS old_diagnosis, any_value(new_diagnosis) AS new_diagnosis,
                  any_value(changed_at) AS changed_at, count(*)::INT AS copies
           FROM diagnosis_changes GROUP BY seq),
o AS (SELECT *, row_number() OVER (PARTITION BY note_id ORDER BY seq)::INT AS note_order,
             lag(new_diagnosis) OVER (PARTITION BY note_id ORDER BY seq) AS prev_new FROM d)
SELECT seq, op, note_id, screening_id, old_diagnosis, new_diagnosis, changed_at, copies, note_order,
       CASE WHEN note_order = 1 THEN true ELSE op = 'update' AND old_diagnosis IS NOT DISTINCT FROM prev_new END AS chain_ok
FROM o
