WITH v AS (SELECT payload_id, clinic_id, body::JSON AS j FROM forecast_payloads
           WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
e AS (SELECT payload_id, clinic_id, j, unnest(range(json_array_length(j, '$.forecast')::BIGINT)) AS pos FROM v
      WHERE json_type(j, '$.forecast') = 'ARRAY')
SELECT payload_id, clinic_id, pos::INT AS position,
       TRY_CAST(json_extract(j, '$.forecast[' || pos || '].year') AS INT) AS year,
       json_extract_string(j, '$.forecast[' || pos || '].month') AS month,
       TRY_CAST(json_extract(j, '$.forecast[' || pos || '].monthnum') AS INT) AS monthnum,
       coalesce(TRY_CAST(TRY_CAST(json_extract(j, '$.forecast[' || pos || '].predicted_cases') AS DOUBLE) AS BIGINT), 0) AS predicted_cases,
       TRY_CAST(json_extract(j, '$.metrics.r2_accuracy') AS DOUBLE) AS r2_accuracy
FROM e
