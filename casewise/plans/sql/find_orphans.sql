SELECT 'doctor_notes.screening_id' AS relation, CAST(c.screening_id AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM doctor_notes c WHERE c.screening_id IS NOT NULL AND true AND c.screening_id NOT IN (SELECT id FROM screening_data WHERE id IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'doctor_notes.doctor_id' AS relation, CAST(c.doctor_id AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM doctor_notes c WHERE c.doctor_id IS NOT NULL AND true AND c.doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'screening_data.doctor_id' AS relation, CAST(c.doctor_id AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM screening_data c WHERE c.doctor_id IS NOT NULL AND true AND c.doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'screening_data.clinic_id' AS relation, CAST(c.clinic_id AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM screening_data c WHERE c.clinic_id IS NOT NULL AND true AND c.clinic_id NOT IN (SELECT clinic_id FROM clinics WHERE clinic_id IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'disease_counts.clinic_id' AS relation, CAST(c.clinic_id AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM disease_counts c WHERE c.clinic_id IS NOT NULL AND true AND c.clinic_id NOT IN (SELECT clinic_id FROM clinics WHERE clinic_id IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'forecast_payloads.clinic_id' AS relation, CAST(c.clinic_id AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM forecast_payloads c WHERE c.clinic_id IS NOT NULL AND true AND c.clinic_id NOT IN (SELECT clinic_id FROM clinics WHERE clinic_id IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'staged_counts.clinic_code' AS relation, CAST(c.clinic_code AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM staged_counts c WHERE c.clinic_code IS NOT NULL AND true AND c.clinic_code NOT IN (SELECT clinic_code FROM clinics WHERE clinic_code IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'schedule_changes.screening_id' AS relation, CAST(c.screening_id AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM schedule_changes c WHERE c.screening_id IS NOT NULL AND true AND c.screening_id NOT IN (SELECT id FROM screening_data WHERE id IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'diagnosis_changes.screening_id' AS relation, CAST(c.screening_id AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM diagnosis_changes c WHERE c.screening_id IS NOT NULL AND true AND c.screening_id NOT IN (SELECT id FROM screening_data WHERE id IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'diagnosis_changes.note_id' AS relation, CAST(c.note_id AS VARCHAR) AS value, count(*)::BIGINT AS rows FROM diagnosis_changes c WHERE c.note_id IS NOT NULL AND op = 'update' AND c.note_id NOT IN (SELECT id FROM doctor_notes WHERE id IS NOT NULL) GROUP BY 1, 2
