SELECT 'disease_counts' AS table_name, id AS row_id, rule FROM (
  SELECT id, unnest([CASE WHEN weather NOT IN ('Sunny', 'Rainy') THEN 'weather:enum' END,
                     CASE WHEN month_num NOT BETWEEN 1 AND 12 THEN 'month_num:range' END,
                     CASE WHEN length(disease) > 100 THEN 'disease:length' END,
                     CASE WHEN length(month) > 50 THEN 'month:length' END]) AS rule FROM disease_counts)
WHERE rule IS NOT NULL
UNION ALL
SELECT 'screening_data', id, rule FROM (
  SELECT id, unnest([CASE WHEN status NOT IN ('pending', 'approved', 'rejected') THEN 'status:enum' END,
                     CASE WHEN consultation_status NOT IN ('pending', 'in_progress', 'completed') THEN 'consultation_status:enum' END,
                     CASE WHEN consultation_mode NOT IN ('online', 'face_to_face') THEN 'consultation_mode:enum' END,
                     CASE WHEN length(temperature) > 10 THEN 'temperature:length' END,
                     CASE WHEN length(blood_pressure) > 15 THEN 'blood_pressure:length' END,
                     CASE WHEN length(weight) > 10 THEN 'weight:length' END]) AS rule FROM screening_data)
WHERE rule IS NOT NULL
UNION ALL
SELECT 'doctor_notes', id, rule FROM (
  SELECT id, unnest([CASE WHEN screening_id IS NULL THEN 'screening_id:not_null' END,
                     CASE WHEN doctor_id IS NULL THEN 'doctor_id:not_null' END,
                     CASE WHEN created_at IS NULL THEN 'created_at:not_null' END]) AS rule FROM doctor_notes)
WHERE rule IS NOT NULL
