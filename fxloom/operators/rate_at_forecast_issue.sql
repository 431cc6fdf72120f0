-- Last tick of the currency at each forecast's issue time, by an as-of join.
WITH f AS (
    SELECT timezone('UTC', datetime) AS datetime, currency, rate, timezone('UTC', datetime_hour) AS datetime_hour
    FROM rate_forecasts WHERE datetime IS NOT NULL AND currency IS NOT NULL
), i AS (
    SELECT timezone('UTC', datetime) AS datetime, currency, max(rate) AS rate FROM rate_ticks
    WHERE datetime IS NOT NULL AND currency IS NOT NULL AND rate IS NOT NULL GROUP BY 1, 2
)
SELECT f.currency, f.datetime AS issued_at, f.datetime_hour AS target, f.rate AS forecast,
       i.datetime AS tick_time, i.rate AS tick_rate
FROM f ASOF LEFT JOIN i ON f.currency = i.currency AND f.datetime >= i.datetime
