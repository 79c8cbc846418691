WITH conformed AS (
WITH p AS (SELECT *,
  CASE WHEN isfinite(TRY_CAST(trim(year, ' 	

') AS DOUBLE)) THEN trunc(TRY_CAST(trim(year, ' 	

') AS DOUBLE))::INT END AS y,
  CASE WHEN isfinite(TRY_CAST(trim(month_num, ' 	

') AS DOUBLE)) THEN trunc(TRY_CAST(trim(month_num, ' 	

') AS DOUBLE)) END AS mnum,
  CASE lower(trim(month, ' 	

')) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3
    WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8
    WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END AS mname,
  CASE WHEN isfinite(TRY_CAST(trim(cases, ' 	

') AS DOUBLE)) THEN trunc(TRY_CAST(trim(cases, ' 	

') AS DOUBLE))::BIGINT ELSE 0 END AS c
  FROM staged_counts),
q AS (SELECT *, (CASE WHEN mnum BETWEEN 1 AND 12 THEN mnum ELSE mname END)::INT AS mn FROM p)
SELECT batch_file, clinic_code, y AS year, monthname(make_date(2000, mn, 1)) AS month, mn AS month_num,
       CASE WHEN mn BETWEEN 3 AND 5 THEN 'Hot' WHEN mn BETWEEN 6 AND 11 THEN 'Rainy' ELSE 'Cold' END AS weather,
       regexp_replace(disease, '^\s+|\s+$', '', 'g') AS disease, c AS cases
FROM q WHERE y IS NOT NULL AND mn IS NOT NULL
)
SELECT clinic_code, year, month, month_num, weather, sum(cases)::BIGINT AS total_cases,
       row_number() OVER (PARTITION BY clinic_code ORDER BY year, month_num, month, weather)::INT AS step
FROM conformed GROUP BY clinic_code, year, month, month_num, weather
