-- Running realized profit per currency.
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
),
positions AS (
    SELECT c.currency, c.date_hour, c.rate AS rate_fact, i.rate_future,
           CASE WHEN i.rate_future > c.rate THEN 1000000 WHEN i.rate_future < c.rate THEN -1000000 ELSE 0 END
               AS amount_cur,
           CAST(CASE WHEN i.rate_future > c.rate THEN -1000000 * CAST(c.rate AS DECIMAL(22, 8))
                     WHEN i.rate_future < c.rate THEN 1000000 * CAST(c.rate AS DECIMAL(22, 8)) ELSE 0 END
                AS DECIMAL(22, 8)) AS amount_base
    FROM closes c LEFT JOIN issued i ON i.currency = c.currency AND i.issue_hour = c.date_hour
),
labels AS (
    SELECT currency, currency || ' (' || coalesce(CAST(scale AS VARCHAR), '') || ')' AS currency_name
    FROM currency_dim WHERE is_basic = false AND currency IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY currency ORDER BY id NULLS LAST, currency_name) = 1
),
deals AS (
    SELECT d.date_hour, l.currency_name,
           p.rate_fact AS prev_rate_fact, p.rate_future AS rate_predicted, d.rate_fact, d.rate_future,
           CASE WHEN p.rate_future > p.rate_fact THEN 'up' WHEN p.rate_future < p.rate_fact THEN 'down'
                WHEN p.rate_future = p.rate_fact THEN 'no motion' END AS motion_predicted,
           CASE WHEN d.rate_fact > p.rate_fact THEN 'up' WHEN d.rate_fact < p.rate_fact THEN 'down'
                WHEN d.rate_fact = p.rate_fact THEN 'no motion' END AS motion_fact,
           CASE WHEN d.rate_future > d.rate_fact THEN 'up' WHEN d.rate_future < d.rate_fact THEN 'down'
                WHEN d.rate_future = d.rate_fact THEN 'no motion' END AS motion_future,
           CAST(abs(p.rate_future - p.rate_fact) * CAST(1000000 AS DECIMAL(22, 8)) AS DECIMAL(22, 8)) AS profit_predicted,
           CAST(p.amount_cur * CAST(d.rate_fact AS DECIMAL(22, 8)) + p.amount_base AS DECIMAL(22, 8)) AS profit_fact,
           CAST(abs(d.rate_future - d.rate_fact) * CAST(1000000 AS DECIMAL(22, 8)) AS DECIMAL(22, 8)) AS profit_future,
           d.currency
    FROM positions d
    LEFT JOIN positions p ON p.currency = d.currency AND p.date_hour = d.date_hour - INTERVAL 1 HOUR
    LEFT JOIN labels l ON l.currency = d.currency
)
SELECT currency, date_hour, profit_fact,
       CAST(coalesce(sum(profit_fact) OVER (PARTITION BY currency ORDER BY date_hour
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(32, 8)) AS cumulative
FROM deals
