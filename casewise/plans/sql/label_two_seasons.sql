SELECT id, month_num, weather, CASE WHEN month_num BETWEEN 6 AND 11 THEN 'Rainy' ELSE 'Sunny' END AS expected,
       coalesce(weather = CASE WHEN month_num BETWEEN 6 AND 11 THEN 'Rainy' ELSE 'Sunny' END, false) AS matches
FROM disease_counts
