-- The forecast that counts per currency and target hour.
WITH fc AS (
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
SELECT currency, target_hour, issued_at, issue_hour, rate FROM winners
