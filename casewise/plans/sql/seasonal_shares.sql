WITH t AS (SELECT clinic_id, month_num, regexp_replace(disease, '^\s+|\s+$', '', 'g') AS disease, sum(cases)::BIGINT AS weight FROM disease_counts GROUP BY ALL),
s AS (SELECT *, (sum(weight) OVER (PARTITION BY clinic_id, month_num))::BIGINT AS month_total FROM t)
SELECT clinic_id, month_num, disease, weight, month_total, weight / month_total AS share FROM s WHERE month_total > 0
