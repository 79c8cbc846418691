WITH v AS (SELECT payload_id, clinic_id, body::JSON AS j FROM forecast_payloads
           WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
e AS (SELECT payload_id, clinic_id, j, unnest(range(json_array_length(j, '$.forecast')::BIGINT)) AS pos FROM v
      WHERE json_type(j, '$.forecast') = 'ARRAY'),
docs AS (SELECT payload_id, clinic_id, pos::INT AS position, json_extract(j, '$.forecast[' || pos || ']') AS el,
       TRY_CAST(json_extract(j, '$.forecast[' || pos || '].year') AS INT) AS year,
       TRY_CAST(json_extract(j, '$.forecast[' || pos || '].monthnum') AS INT) AS monthnum,
       coalesce(TRY_CAST(TRY_CAST(json_extract(j, '$.forecast[' || pos || '].predicted_cases') AS DOUBLE) AS BIGINT), 0) AS t
FROM e),
md AS (SELECT clinic_id, month_num, regexp_replace(disease, '^\s+|\s+$', '', 'g') AS disease, sum(cases)::HUGEINT AS w FROM disease_counts GROUP BY ALL),
ms AS (SELECT *, sum(w) OVER (PARTITION BY clinic_id, month_num) AS s FROM md),
gd AS (SELECT clinic_id, regexp_replace(disease, '^\s+|\s+$', '', 'g') AS disease, sum(cases)::HUGEINT AS w FROM disease_counts GROUP BY ALL),
gs AS (SELECT *, sum(w) OVER (PARTITION BY clinic_id) AS s FROM gd),
has AS (SELECT DISTINCT clinic_id, month_num FROM ms WHERE s > 0),
pick AS (
  SELECT d.payload_id, d.position, d.clinic_id, d.t, ms.disease, ms.w, ms.s FROM docs d
  JOIN ms ON ms.clinic_id = d.clinic_id AND ms.month_num = d.monthnum AND ms.s > 0
  UNION ALL
  SELECT d.payload_id, d.position, d.clinic_id, d.t, gs.disease, gs.w, gs.s FROM docs d
  JOIN gs ON gs.clinic_id = d.clinic_id AND gs.s > 0
  WHERE NOT EXISTS (SELECT 1 FROM has WHERE has.clinic_id = d.clinic_id AND has.month_num = d.monthnum)),
parts AS (SELECT *, (t * w) // s AS base, (t * w) % s AS rem FROM pick),
ranked AS (SELECT *, row_number() OVER (PARTITION BY payload_id, position ORDER BY rem DESC, disease) AS rk,
                  t - sum(base) OVER (PARTITION BY payload_id, position) AS left_over FROM parts),
alloc AS (SELECT payload_id, position, clinic_id, disease,
                 (base + CASE WHEN rk <= left_over THEN 1 ELSE 0 END)::BIGINT AS cases FROM ranked)
SELECT payload_id, position, clinic_id, disease, cases FROM alloc
