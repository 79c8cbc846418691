WITH eff AS (SELECT DISTINCT seq, screening_id, new_time FROM schedule_changes
             WHERE old_time IS NOT NULL AND new_time IS NOT NULL AND old_time <> new_time),
last AS (SELECT screening_id, arg_max(new_time, seq) AS new_time FROM eff GROUP BY screening_id)
SELECT n.id AS note_id, n.screening_id, coalesce(l.new_time, n.schedule_time) AS schedule_time,
       l.screening_id IS NOT NULL AS moved
FROM doctor_notes n LEFT JOIN last l ON l.screening_id = n.screening_id
