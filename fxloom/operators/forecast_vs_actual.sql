-- Each winning forecast beside the close of its target hour.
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
SELECT w.currency, w.target_hour, w.rate AS forecast, c.rate AS actual, w.rate - c.rate AS error,
       CASE WHEN c.rate <> 0 THEN abs(CAST(w.rate - c.rate AS DOUBLE)) / CAST(c.rate AS DOUBLE) END AS abs_pct_error
FROM winners w LEFT JOIN closes c ON c.currency = w.currency AND c.date_hour = w.target_hour
