WITH t AS (SELECT clinic_id, regexp_replace(disease, '^\s+|\s+$', '', 'g') AS disease, sum(cases)::BIGINT AS weight FROM disease_counts GROUP BY ALL),
s AS (SELECT *, (sum(weight) OVER (PARTITION BY clinic_id))::BIGINT AS total FROM t)
SELECT clinic_id, disease, weight, total, weight / total AS share FROM s WHERE total > 0
