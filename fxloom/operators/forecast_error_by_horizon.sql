-- Error of stored forecasts against the observed close, by hours ahead.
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
f AS (
    SELECT currency, date_trunc('hour', timezone('UTC', datetime_hour)) AS date_hour, rate AS forecast,
           CAST((epoch(date_trunc('hour', timezone('UTC', datetime_hour))) - epoch(date_trunc('hour', timezone('UTC', datetime)))) / 3600 AS BIGINT) AS horizon_hours
    FROM rate_forecasts WHERE datetime IS NOT NULL AND currency IS NOT NULL AND datetime_hour IS NOT NULL
)
SELECT f.currency, f.horizon_hours, count(*) AS n_forecasts,
       avg(abs(CAST(f.forecast AS DOUBLE) - CAST(c.rate AS DOUBLE))) AS mae,
       sqrt(avg((CAST(f.forecast AS DOUBLE) - CAST(c.rate AS DOUBLE)) * (CAST(f.forecast AS DOUBLE) - CAST(c.rate AS DOUBLE)))) AS rmse
FROM f JOIN closes c ON c.currency = f.currency AND c.date_hour = f.date_hour
WHERE f.forecast IS NOT NULL AND c.rate IS NOT NULL
GROUP BY f.currency, f.horizon_hours
