-- Target hours forecast more than once.
WITH fc AS (
    SELECT timezone('UTC', datetime) AS datetime, currency, rate, timezone('UTC', datetime_hour) AS datetime_hour
    FROM rate_forecasts WHERE datetime IS NOT NULL AND currency IS NOT NULL AND datetime_hour IS NOT NULL
)
SELECT currency, date_trunc('hour', datetime_hour) AS target_hour, count(*) AS n_forecasts,
       count(DISTINCT date_trunc('hour', datetime)) AS n_issue_hours, min(rate) AS min_rate, max(rate) AS max_rate,
       CAST(max(rate) - min(rate) AS DECIMAL(13, 8)) AS spread
FROM fc GROUP BY 1, 2 HAVING count(*) >= 2
