WITH v AS (SELECT payload_id, clinic_id, body::JSON AS j FROM forecast_payloads
           WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
e AS (SELECT payload_id, clinic_id, j, unnest(range(json_array_length(j, '$.forecast')::BIGINT)) AS pos FROM v
      WHERE json_type(j, '$.forecast') = 'ARRAY'),
docs AS (SELECT payload_id, clinic_id, pos::INT AS position, json_extract(j, '$.forecast[' || pos || ']') AS el,
       TRY_CAST(json_extract(j, '$.forecast[' || pos || '].year') AS INT) AS year,
       TRY_CAST(json_extract(j, '$.forecast[' || pos || '].monthnum') AS INT) AS monthnum,
       coalesce(TRY_CAST(TRY_CAST(json_extract(j, '$.forecast[' || pos || '].predicted_cases') AS DOUBLE) AS BIGINT), 0) AS t
FROM e)
SELECT payload_id, position,
  CASE WHEN year IS NOT NULL AND monthnum IS NOT NULL THEN
    concat_ws(chr(10), printf('%04d-%02d', year, monthnum),
      NULLIF(array_to_string(list_transform(
        coalesce(TRY_CAST(json_extract(el, '$.diseases') AS STRUCT(name VARCHAR, cases DOUBLE)[]), []),
        lambda d: '• ' || d.name || ' – ' || CAST(CAST(d.cases AS BIGINT) AS VARCHAR)), chr(10)), ''))
  END AS text
FROM docs
