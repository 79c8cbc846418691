SELECT DISTINCT clinic_id, year, month_num, sin(2 * pi() * (month_num - 1) / 12) AS m_sin,
       cos(2 * pi() * (month_num - 1) / 12) AS m_cos FROM disease_counts
