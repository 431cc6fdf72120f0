-- Close of every currency-hour: the latest tick's rate.
WITH ticks AS (
    SELECT timezone('UTC', datetime) AS datetime, currency, rate
    FROM rate_ticks WHERE datetime IS NOT NULL AND currency IS NOT NULL
),
closes AS (
    SELECT currency, date_trunc('hour', datetime) AS date_hour, rate
    FROM ticks
    QUALIFY row_number() OVER (PARTITION BY currency, date_trunc('hour', datetime)
                               ORDER BY datetime DESC, rate DESC NULLS LAST) = 1
)
SELECT date_hour, currency, rate FROM closes
