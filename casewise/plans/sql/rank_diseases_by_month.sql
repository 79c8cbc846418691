WITH t AS (SELECT clinic_id, month_num, regexp_replace(disease, '^\s+|\s+$', '', 'g') AS disease, sum(cases)::BIGINT AS cases FROM disease_counts GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY clinic_id, month_num ORDER BY cases DESC, disease)::INT AS rank FROM t
