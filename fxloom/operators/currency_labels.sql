-- Label of every tradable dimension row.
WITH t AS (SELECT * FROM currency_dim WHERE is_basic = false)
SELECT currency, coalesce(currency, '') || ' (' || coalesce(CAST(scale AS VARCHAR), '') || ')' AS currency_name FROM t
