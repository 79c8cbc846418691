SELECT CASE WHEN e.id IS NULL THEN 'unknown_encounter'
            WHEN e.schedule_time IS NULL THEN 'no_encounter_time'
            ELSE 'no_diagnosis' END AS reason,
       count(*)::BIGINT AS notes
FROM doctor_notes n LEFT JOIN screening_data e ON e.id = n.screening_id
WHERE e.id IS NULL OR e.schedule_time IS NULL OR n.diagnosis IS NULL
GROUP BY 1
