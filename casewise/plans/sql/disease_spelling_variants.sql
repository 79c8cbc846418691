WITH d AS (SELECT split_part(diagnosis, '|', 1) AS disease FROM doctor_notes WHERE diagnosis IS NOT NULL)
SELECT rtrim(lower(disease), ' ') AS key, list_sort(list(DISTINCT disease)) AS variants, count(*)::BIGINT AS n_notes
FROM d GROUP BY 1 HAVING count(DISTINCT disease) >= 2
