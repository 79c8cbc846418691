WITH c AS (
  SELECT clinic_id, rtrim(lower(disease), ' ') AS disease_key, year, month_num, sum(cases) AS cases FROM disease_counts GROUP BY ALL),
m AS (SELECT DISTINCT clinic_id, year, month_num FROM c),
clinics AS (SELECT clinic_id, count(*)::INT AS history_months, max(year * 12 + month_num - 1) AS last FROM m GROUP BY clinic_id),
norms AS (
  SELECT disease_key, month_num, sum(cases) / (SELECT count(*) FROM m JOIN clinics USING (clinic_id) WHERE history_months >= 24 AND m.month_num = c.month_num) AS norm
  FROM c JOIN clinics USING (clinic_id) WHERE history_months >= 24 GROUP BY disease_key, month_num),
levels AS (
  SELECT clinic_id, history_months, last, (SELECT sum(cases) FROM c WHERE c.clinic_id = k.clinic_id)
         / (SELECT sum(norm) FROM m JOIN norms USING (month_num) WHERE m.clinic_id = k.clinic_id) AS level
  FROM clinics k WHERE history_months < 24)
SELECT clinic_id, ((last + i) // 12)::INT AS year, month_num, disease_key, history_months, level * norm AS expected_cases
FROM levels, range(1, 13) r(i) JOIN norms ON month_num = (last + i) % 12 + 1 WHERE norm > 0 AND level IS NOT NULL
