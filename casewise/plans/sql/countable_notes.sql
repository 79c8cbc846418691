SELECT n.id AS note_id, n.screening_id, e.clinic_id, n.diagnosis, e.schedule_time
FROM doctor_notes n JOIN screening_data e ON e.id = n.screening_id
WHERE n.diagnosis IS NOT NULL AND e.schedule_time IS NOT NULL
