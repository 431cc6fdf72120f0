-- Cross rate of every ordered pair of tradable currencies per hour.
WITH ticks AS (
    SELECT timezone('UTC', datetime) AS datetime, currency, rate
    FROM rate_ticks WHERE datetime IS NOT NULL AND currency IS NOT NULL
),
closes AS (
    SELECT currency, date_trunc('hour', datetime) AS date_hour, rate
    FROM ticks
    QUALIFY row_number() OVER (PARTITION BY currency, date_trunc('hour', datetime)
                               ORDER BY datetime DESC, rate DESC NULLS LAST) = 1
),
scales AS (
    SELECT currency, scale FROM currency_dim WHERE is_basic = false AND currency IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY currency ORDER BY id NULLS LAST, scale) = 1
),
units AS (
    SELECT c.date_hour, c.currency, CAST(c.rate AS DOUBLE) / s.scale AS unit
    FROM closes c JOIN scales s ON s.currency = c.currency WHERE c.rate > 0 AND s.scale > 0
)
SELECT a.date_hour, a.currency AS currency_a, b.currency AS currency_b, a.unit / b.unit AS cross
FROM units a JOIN units b ON a.date_hour = b.date_hour AND a.currency <> b.currency
