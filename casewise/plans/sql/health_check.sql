SELECT 1 AS position, 'id' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(id)::BIGINT AS non_null, count(DISTINCT id)::BIGINT AS distinct_values, count(*) = 0 AS is_empty FROM disease_counts
UNION ALL
SELECT 2 AS position, 'clinic_id' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(clinic_id)::BIGINT AS non_null, count(DISTINCT clinic_id)::BIGINT AS distinct_values, count(*) = 0 AS is_empty FROM disease_counts
UNION ALL
SELECT 3 AS position, 'year' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(year)::BIGINT AS non_null, count(DISTINCT year)::BIGINT AS distinct_values, count(*) = 0 AS is_empty FROM disease_counts
UNION ALL
SELECT 4 AS position, 'month' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(month)::BIGINT AS non_null, count(DISTINCT month)::BIGINT AS distinct_values, count(*) = 0 AS is_empty FROM disease_counts
UNION ALL
SELECT 5 AS position, 'month_num' AS column_name, 'int' AS data_type, count(*)::BIGINT AS row_count, count(month_num)::BIGINT AS non_null, count(DISTINCT month_num)::BIGINT AS distinct_values, count(*) = 0 AS is_empty FROM disease_counts
UNION ALL
SELECT 6 AS position, 'weather' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(weather)::BIGINT AS non_null, count(DISTINCT weather)::BIGINT AS distinct_values, count(*) = 0 AS is_empty FROM disease_counts
UNION ALL
SELECT 7 AS position, 'disease' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(disease)::BIGINT AS non_null, count(DISTINCT disease)::BIGINT AS distinct_values, count(*) = 0 AS is_empty FROM disease_counts
UNION ALL
SELECT 8 AS position, 'cases' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(cases)::BIGINT AS non_null, count(DISTINCT cases)::BIGINT AS distinct_values, count(*) = 0 AS is_empty FROM disease_counts
