SELECT clinic_id, year(schedule_time)::INT AS year, month(schedule_time)::INT AS month_num,
       CASE WHEN month(schedule_time) BETWEEN 3 AND 5 THEN 'Hot'
            WHEN month(schedule_time) BETWEEN 6 AND 11 THEN 'Rainy' ELSE 'Cold' END AS season,
       count(*)::BIGINT AS encounters
FROM screening_data WHERE schedule_time IS NOT NULL GROUP BY ALL
