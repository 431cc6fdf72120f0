-- Share of observed hours with a forecast, per currency and day.
WITH ticks AS (
    SELECT timezone('UTC', datetime) AS datetime, currency, rate
    FROM rate_ticks WHERE datetime IS NOT NULL AND currency IS NOT NULL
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
),
hours AS (
    SELECT DISTINCT currency, date_trunc('hour', datetime) AS date_hour FROM ticks
)
SELECT h.currency, CAST(h.date_hour AS DATE) AS day, count(*) AS n_close_hours, count(w.target_hour) AS n_forecast_hours,
       CAST(count(w.target_hour) AS DOUBLE) / count(*) AS coverage
FROM hours h LEFT JOIN winners w ON w.currency = h.currency AND w.target_hour = h.date_hour
GROUP BY 1, 2
