-- Hours without a tick between a currency's first and last tick.
WITH ticks AS (
    SELECT timezone('UTC', datetime) AS datetime, currency, rate
    FROM rate_ticks WHERE datetime IS NOT NULL AND currency IS NOT NULL
),
hours AS (
    SELECT DISTINCT currency, date_trunc('hour', datetime) AS date_hour FROM ticks
), spans AS (
    SELECT currency, min(date_hour) AS lo, max(date_hour) AS hi FROM hours GROUP BY currency
), every_hour AS (
    SELECT currency, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS date_hour FROM spans
), missing AS (
    SELECT currency, date_hour FROM every_hour EXCEPT SELECT currency, date_hour FROM hours
)
SELECT currency, date_hour FROM missing
