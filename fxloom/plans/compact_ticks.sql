-- Distinct tick rows with their UTC day.
WITH t AS (
    SELECT timezone('UTC', datetime) AS datetime, currency, rate FROM rate_ticks
)
SELECT DISTINCT CAST(datetime AS DATE) AS day, datetime, currency, rate FROM t
