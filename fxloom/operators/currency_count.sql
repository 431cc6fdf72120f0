-- Number of tradable dimension rows.
WITH t AS (SELECT * FROM currency_dim WHERE is_basic = false)
SELECT CAST(count(*) AS BIGINT) AS n FROM t
