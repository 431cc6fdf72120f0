-- Runs of at least 24 consecutive hours with one unchanged close.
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
isl AS (
    SELECT currency, date_hour, rate,
           date_hour - row_number() OVER (PARTITION BY currency, rate ORDER BY date_hour) * INTERVAL 1 HOUR AS grp
    FROM closes WHERE rate IS NOT NULL
)
SELECT currency, min(date_hour) AS run_start, max(date_hour) AS run_end, count(*) AS hours, rate
FROM isl GROUP BY currency, rate, grp HAVING count(*) >= 24
