WITH f AS (SELECT screening_id, min(id) AS note_id FROM doctor_notes GROUP BY screening_id)
SELECT e.id AS screening_id, e.clinic_id, f.note_id, n.diagnosis, e.schedule_time
FROM f JOIN doctor_notes n ON n.id = f.note_id JOIN screening_data e ON e.id = f.screening_id
