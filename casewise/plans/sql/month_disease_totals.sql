SELECT clinic_id, month_num, regexp_replace(disease, '^\s+|\s+$', '', 'g') AS disease, sum(cases)::BIGINT AS cases FROM disease_counts GROUP BY ALL
