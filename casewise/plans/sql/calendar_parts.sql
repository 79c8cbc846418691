SELECT id AS screening_id, CAST(schedule_time AS DATE) AS visit_date, year(schedule_time)::INT AS year,
       strftime(schedule_time, '%B') AS month, month(schedule_time)::INT AS month_num
FROM screening_data WHERE schedule_time IS NOT NULL
