SELECT n.id AS note_id, n.screening_id, n.schedule_time AS stored_time, e.schedule_time,
       n.schedule_time IS DISTINCT FROM e.schedule_time AS stale
FROM doctor_notes n LEFT JOIN screening_data e ON e.id = n.screening_id
