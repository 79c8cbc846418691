WITH j AS (
  SELECT e.schedule_time, floor(epoch_us(timezone('UTC', n.created_at)) - epoch_us(e.schedule_time)) AS us
  FROM doctor_notes n JOIN screening_data e ON e.id = n.screening_id
  WHERE n.diagnosis IS NOT NULL AND e.schedule_time IS NOT NULL),
d AS (SELECT schedule_time, floor(us / 86400000000.0)::BIGINT AS lag_days FROM j)
SELECT year(schedule_time)::INT AS year, month(schedule_time)::INT AS month_num, count(*)::BIGINT AS notes,
       count(*) FILTER (WHERE lag_days >= 30)::BIGINT AS late_30,
       count(*) FILTER (WHERE lag_days >= 365)::BIGINT AS late_365, max(lag_days)::BIGINT AS max_lag_days
FROM d GROUP BY ALL
