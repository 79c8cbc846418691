WITH t AS (SELECT DISTINCT clinic_id, regexp_replace(disease, '^\s+|\s+$', '', 'g') AS disease FROM disease_counts)
SELECT clinic_id, disease, (count(*) OVER (PARTITION BY clinic_id))::INT AS n_diseases,
       1.0 / count(*) OVER (PARTITION BY clinic_id) AS share FROM t
