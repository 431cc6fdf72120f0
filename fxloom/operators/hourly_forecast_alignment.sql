-- Per observed currency-hour: the forecast for it and the one made during it.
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
fc AS (
    SELECT timezone('UTC', datetime) AS datetime, currency, rate, timezone('UTC', datetime_hour) AS datetime_hour
    FROM rate_forecasts
    WHERE datetime IS NOT NULL AND currency IS NOT NULL AND datetime_hour IS NOT NULL
), winners AS (
    SELECT currency, date_trunc('hour', datetime_hour) AS target_hour, datetime AS issued_at,
           date_trunc('hour', datetime) AS issue_hour, rate
    FROM fc
    QUALIFY row_number() OVER (PARTITION BY currency, date_trunc('hour', datetime_hour)
                               ORDER BY datetime DESC, rate DESC NULLS LAST) = 1
), issued AS (
    SELECT currency, issue_hour, rate AS rate_future, target_hour AS future_target
    FROM winners
    QUALIFY row_number() OVER (PARTITION BY currency, issue_hour ORDER BY target_hour) = 1
)
SELECT c.date_hour, c.currency, c.rate AS close, w.rate AS rate_predicted, i.rate_future, i.future_target
FROM closes c
LEFT JOIN winners w ON w.currency = c.currency AND w.target_hour = c.date_hour
LEFT JOIN issued i ON i.currency = c.currency AND i.issue_hour = c.date_hour
