-- Daily rates as 24 equal hours on days without any tick.
WITH ticks AS (
    SELECT timezone('UTC', datetime) AS datetime, currency, rate
    FROM rate_ticks WHERE datetime IS NOT NULL AND currency IS NOT NULL
),
daily AS (
    SELECT timezone('UTC', date) AS date, currency, rate FROM daily_rates WHERE date IS NOT NULL
),
tick_days AS (
    SELECT DISTINCT date_trunc('day', datetime) AS day FROM ticks
), fallback AS (
    SELECT date_trunc('day', d.date) + h * INTERVAL 1 HOUR AS date_hour, d.currency, d.rate
    FROM daily d, range(24) r(h)
    WHERE date_trunc('day', d.date) NOT IN (SELECT day FROM tick_days)
)
SELECT date_hour, currency, rate FROM fallback
