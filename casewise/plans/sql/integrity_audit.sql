SELECT 'duplicate_key' AS check_name, count(*)::BIGINT AS checked,
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM disease_counts
                 GROUP BY clinic_id, year, month_num, rtrim(lower(disease), ' ') HAVING count(*) > 1)), 0)::BIGINT AS failures
FROM disease_counts
UNION ALL
SELECT 'orphan:doctor_notes.screening_id', count(*)::BIGINT,
       count(*) FILTER (WHERE true AND screening_id IS NOT NULL AND screening_id NOT IN (SELECT id FROM screening_data WHERE id IS NOT NULL))::BIGINT
FROM doctor_notes
UNION ALL
SELECT 'orphan:doctor_notes.doctor_id', count(*)::BIGINT,
       count(*) FILTER (WHERE true AND doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL))::BIGINT
FROM doctor_notes
UNION ALL
SELECT 'orphan:screening_data.doctor_id', count(*)::BIGINT,
       count(*) FILTER (WHERE true AND doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL))::BIGINT
FROM screening_data
UNION ALL
SELECT 'orphan:screening_data.clinic_id', count(*)::BIGINT,
       count(*) FILTER (WHERE true AND clinic_id IS NOT NULL AND clinic_id NOT IN (SELECT clinic_id FROM clinics WHERE clinic_id IS NOT NULL))::BIGINT
FROM screening_data
UNION ALL
SELECT 'orphan:disease_counts.clinic_id', count(*)::BIGINT,
       count(*) FILTER (WHERE true AND clinic_id IS NOT NULL AND clinic_id NOT IN (SELECT clinic_id FROM clinics WHERE clinic_id IS NOT NULL))::BIGINT
FROM disease_counts
UNION ALL
SELECT 'orphan:forecast_payloads.clinic_id', count(*)::BIGINT,
       count(*) FILTER (WHERE true AND clinic_id IS NOT NULL AND clinic_id NOT IN (SELECT clinic_id FROM clinics WHERE clinic_id IS NOT NULL))::BIGINT
FROM forecast_payloads
UNION ALL
SELECT 'orphan:staged_counts.clinic_code', count(*)::BIGINT,
       count(*) FILTER (WHERE true AND clinic_code IS NOT NULL AND clinic_code NOT IN (SELECT clinic_code FROM clinics WHERE clinic_code IS NOT NULL))::BIGINT
FROM staged_counts
UNION ALL
SELECT 'orphan:schedule_changes.screening_id', count(*)::BIGINT,
       count(*) FILTER (WHERE true AND screening_id IS NOT NULL AND screening_id NOT IN (SELECT id FROM screening_data WHERE id IS NOT NULL))::BIGINT
FROM schedule_changes
UNION ALL
SELECT 'orphan:diagnosis_changes.screening_id', count(*)::BIGINT,
       count(*) FILTER (WHERE true AND screening_id IS NOT NULL AND screening_id NOT IN (SELECT id FROM screening_data WHERE id IS NOT NULL))::BIGINT
FROM diagnosis_changes
UNION ALL
SELECT 'orphan:diagnosis_changes.note_id', count(*)::BIGINT,
       count(*) FILTER (WHERE op = 'update' AND note_id IS NOT NULL AND note_id NOT IN (SELECT id FROM doctor_notes WHERE id IS NOT NULL))::BIGINT
FROM diagnosis_changes
UNION ALL
SELECT 'domain:disease_counts.weather:enum', count(*)::BIGINT, count(*) FILTER (WHERE coalesce(weather NOT IN ('Sunny', 'Rainy'), false))::BIGINT FROM disease_counts
UNION ALL
SELECT 'domain:disease_counts.month_num:range', count(*)::BIGINT, count(*) FILTER (WHERE coalesce(month_num NOT BETWEEN 1 AND 12, false))::BIGINT FROM disease_counts
UNION ALL
SELECT 'domain:disease_counts.disease:length', count(*)::BIGINT, count(*) FILTER (WHERE coalesce(length(disease) > 100, false))::BIGINT FROM disease_counts
UNION ALL
SELECT 'domain:disease_counts.month:length', count(*)::BIGINT, count(*) FILTER (WHERE coalesce(length(month) > 50, false))::BIGINT FROM disease_counts
UNION ALL
SELECT 'domain:screening_data.status:enum', count(*)::BIGINT, count(*) FILTER (WHERE coalesce(status NOT IN ('pending', 'approved', 'rejected'), false))::BIGINT FROM screening_data
UNION ALL
SELECT 'domain:screening_data.consultation_status:enum', count(*)::BIGINT, count(*) FILTER (WHERE coalesce(consultation_status NOT IN ('pending', 'in_progress', 'completed'), false))::BIGINT FROM screening_data
UNION ALL
SELECT 'domain:screening_data.consultation_mode:enum', count(*)::BIGINT, count(*) FILTER (WHERE coalesce(consultation_mode NOT IN ('online', 'face_to_face'), false))::BIGINT FROM screening_data
UNION ALL
SELECT 'domain:screening_data.temperature:length', count(*)::BIGINT, count(*) FILTER (WHERE coalesce(length(temperature) > 10, false))::BIGINT FROM screening_data
UNION ALL
SELECT 'domain:screening_data.blood_pressure:length', count(*)::BIGINT, count(*) FILTER (WHERE coalesce(length(blood_pressure) > 15, false))::BIGINT FROM screening_data
UNION ALL
SELECT 'domain:screening_data.weight:length', count(*)::BIGINT, count(*) FILTER (WHERE coalesce(length(weight) > 10, false))::BIGINT FROM screening_data
UNION ALL
SELECT 'domain:doctor_notes.screening_id:not_null', count(*)::BIGINT, count(*) FILTER (WHERE coalesce(screening_id IS NULL, false))::BIGINT FROM doctor_notes
UNION ALL
SELECT 'domain:doctor_notes.doctor_id:not_null', count(*)::BIGINT, count(*) FILTER (WHERE coalesce(doctor_id IS NULL, false))::BIGINT FROM doctor_notes
UNION ALL
SELECT 'domain:doctor_notes.created_at:not_null', count(*)::BIGINT, count(*) FILTER (WHERE coalesce(created_at IS NULL, false))::BIGINT FROM doctor_notes
