SELECT clinic_id, regexp_replace(disease, '^\s+|\s+$', '', 'g') AS disease, list_sort(list(DISTINCT month_num)) AS months FROM disease_counts GROUP BY ALL
