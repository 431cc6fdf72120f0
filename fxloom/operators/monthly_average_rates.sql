-- Mean, low and high hourly close per currency and month.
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
SELECT currency, CAST(date_trunc('month', date_hour) AS DATE) AS month, count(*) AS n_hours,
       avg(CAST(rate AS DOUBLE)) AS avg_rate, min(rate) AS min_rate, max(rate) AS max_rate
FROM closes WHERE rate IS NOT NULL GROUP BY 1, 2
