SELECT clinic_id, max(year * 100 + month_num) // 100 AS year, max(year * 100 + month_num) % 100 AS month_num,
       count(DISTINCT (year, month_num))::INT AS n_months FROM disease_counts GROUP BY clinic_id
