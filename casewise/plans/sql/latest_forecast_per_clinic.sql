WITH v AS (SELECT payload_id, clinic_id, fetched_at, body::JSON AS j FROM forecast_payloads
           WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
c AS (SELECT * FROM v WHERE json_type(j, '$.forecast') = 'ARRAY' AND json_array_length(j, '$.forecast') > 0),
b AS (SELECT *, row_number() OVER (PARTITION BY clinic_id ORDER BY fetched_at DESC, payload_id DESC) AS r FROM c),
e AS (SELECT clinic_id, payload_id, j, unnest(range(json_array_length(j, '$.forecast')::BIGINT)) AS pos FROM b WHERE r = 1)
SELECT clinic_id, payload_id, pos::INT AS position,
       TRY_CAST(json_extract(j, '$.forecast[' || pos || '].year') AS INT) AS year,
       json_extract_string(j, '$.forecast[' || pos || '].month') AS month,
       TRY_CAST(json_extract(j, '$.forecast[' || pos || '].monthnum') AS INT) AS monthnum,
       coalesce(TRY_CAST(TRY_CAST(json_extract(j, '$.forecast[' || pos || '].predicted_cases') AS DOUBLE) AS BIGINT), 0) AS predicted_cases
FROM e
