-- Ticks more than 1 % away from their currency-hour's median rate.
WITH t AS (
    SELECT timezone('UTC', datetime) AS datetime, currency, rate FROM rate_ticks
    WHERE datetime IS NOT NULL AND currency IS NOT NULL AND rate IS NOT NULL
), m AS (
    SELECT *, median(CAST(rate AS DOUBLE)) OVER (PARTITION BY currency, date_trunc('hour', datetime)) AS hour_median FROM t
)
SELECT datetime, currency, rate, hour_median, CAST(rate AS DOUBLE) / hour_median - 1 AS deviation
FROM m WHERE abs(CAST(rate AS DOUBLE) / hour_median - 1) > 0.01
