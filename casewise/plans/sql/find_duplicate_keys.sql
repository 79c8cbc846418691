SELECT clinic_id, year, month_num, rtrim(lower(disease), ' ') AS key, count(*)::BIGINT AS n,
       list_sort(list(id)) AS ids, list_sort(list(DISTINCT disease)) AS spellings
FROM disease_counts GROUP BY clinic_id, year, month_num, rtrim(lower(disease), ' ') HAVING count(*) > 1
UNION ALL
SELECT NULL, NULL, NULL, NULL, count(*)::BIGINT, list_sort(list(id)), list_sort(list(DISTINCT disease))
FROM disease_counts GROUP BY id HAVING count(*) > 1
