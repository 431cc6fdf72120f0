-- Days of the daily table without any tick.
WITH ticks AS (
    SELECT timezone('UTC', datetime) AS datetime, currency, rate
    FROM rate_ticks WHERE datetime IS NOT NULL AND currency IS NOT NULL
),
daily AS (
    SELECT timezone('UTC', date) AS date, currency, rate FROM daily_rates WHERE date IS NOT NULL
)
SELECT DISTINCT date_trunc('day', date) AS date FROM daily
WHERE date_trunc('day', date) NOT IN (SELECT date_trunc('day', datetime) FROM ticks)
