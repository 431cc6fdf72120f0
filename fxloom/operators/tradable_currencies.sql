-- Dimension rows that are not the base currency.
WITH t AS (SELECT id, currency, scale, is_basic FROM currency_dim)
SELECT id, currency, scale FROM t WHERE is_basic = false
