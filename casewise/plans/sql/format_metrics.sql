WITH v AS (SELECT payload_id, body::JSON AS j FROM forecast_payloads
           WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.metrics') = 'OBJECT'),
m AS (SELECT payload_id,
        round_even(TRY_CAST(json_extract(j, '$.metrics.r2_accuracy') AS DOUBLE), 2) AS r2,
        round_even(TRY_CAST(json_extract(j, '$.metrics.mae') AS DOUBLE), 2) AS mae,
        round_even(TRY_CAST(json_extract(j, '$.metrics.rmse') AS DOUBLE), 2) AS rmse FROM v)
SELECT payload_id, r2, mae, rmse,
       coalesce(format('{:,.2f}', r2), '0.00') || '%' AS r2_text,
       coalesce(format('{:,.2f}', mae), '0.00') AS mae_text,
       coalesce(format('{:,.2f}', rmse), '0.00') AS rmse_text
FROM m
