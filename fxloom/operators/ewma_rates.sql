-- Exponentially weighted average (alpha 0.1) of each currency's closes, in closed form.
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
k AS (
    SELECT date_hour, currency, rate, row_number() OVER (PARTITION BY currency ORDER BY date_hour) - 1 AS i
    FROM closes WHERE rate IS NOT NULL
)
SELECT date_hour, currency, rate AS close,
       pow(0.9, i) * sum(CASE WHEN i = 0 THEN CAST(rate AS DOUBLE) ELSE 0.1 * CAST(rate AS DOUBLE) * pow(0.9, -i) END)
           OVER (PARTITION BY currency ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ewma
FROM k
