WITH l AS (SELECT clinic_id, (max(year * 100 + month_num) // 100)::INT AS last_year,
                  (max(year * 100 + month_num) % 100)::INT AS last_month_num FROM disease_counts GROUP BY clinic_id)
SELECT clinic_id, last_year, last_month_num, (last_year + 1)::INT AS end_year, 'ok' AS status FROM l
