WITH c AS (SELECT id, disease AS d0, month AS m0, weather AS w0,
  regexp_replace(disease, '^\s+|\s+$', '', 'g') AS disease,
  upper(substr(month, 1, 1)) || lower(substr(month, 2)) AS month,
  upper(substr(weather, 1, 1)) || lower(substr(weather, 2)) AS weather FROM disease_counts)
SELECT id, disease, month, weather,
       (disease IS DISTINCT FROM d0) OR (month IS DISTINCT FROM m0) OR (weather IS DISTINCT FROM w0) AS changed
FROM c
