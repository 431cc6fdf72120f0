-- Log return of each close against the close one hour earlier.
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
returns AS (
    SELECT c.date_hour, c.currency, c.rate AS close, p.rate AS prev_close,
           ln(CAST(c.rate AS DOUBLE) / CAST(p.rate AS DOUBLE)) AS log_return
    FROM closes c JOIN closes p ON p.currency = c.currency AND p.date_hour = c.date_hour - INTERVAL 1 HOUR
    WHERE c.rate > 0 AND p.rate > 0
)
SELECT date_hour, currency, close, prev_close, log_return FROM returns
