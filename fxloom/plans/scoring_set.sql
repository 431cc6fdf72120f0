-- One row per tradable dimension row for the hour after 2024-02-29 23:30:00 UTC.
WITH t AS (SELECT * FROM currency_dim WHERE is_basic = false)
SELECT TIMESTAMP '2024-03-01 00:00:00' AS datetime, currency,
       CAST(epoch(TIMESTAMP '2024-03-01 00:00:00') AS BIGINT) AS datetime_unix, id AS currency_id
FROM t
