-- Deals backtest under the compatibility rules: adjacency by hours % 24 = 1 and three-character scales.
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
    SELECT currency, currency || ' (' || substr(coalesce(CAST(scale AS VARCHAR), ''), 1, 3) || ')' AS currency_name
    FROM currency_dim WHERE is_basic = false AND currency IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY currency ORDER BY id NULLS LAST, currency_name) = 1
),
lagged AS (
    SELECT *, lag(date_hour) OVER w AS prev_hour, lag(rate_fact) OVER w AS prev_fact,
           lag(rate_future) OVER w AS prev_future, lag(amount_cur) OVER w AS prev_cur,
           lag(amount_base) OVER w AS prev_base
    FROM positions WINDOW w AS (PARTITION BY currency ORDER BY date_hour)
), adj AS (
    SELECT *, (CAST((epoch(date_hour) - epoch(prev_hour)) / 3600 AS BIGINT) % 24) = 1 AS ok FROM lagged
), masked AS (
    SELECT date_hour, currency, rate_fact, rate_future, amount_cur, amount_base,
           CASE WHEN ok THEN prev_fact END AS prev_rate_fact, CASE WHEN ok THEN prev_future END AS rate_predicted,
           CASE WHEN ok THEN prev_cur END AS prev_cur, CASE WHEN ok THEN prev_base END AS prev_base
    FROM adj
)
SELECT m.date_hour, l.currency_name, m.prev_rate_fact, m.rate_predicted, m.rate_fact, m.rate_future,
       CASE WHEN m.rate_predicted > m.prev_rate_fact THEN 'up' WHEN m.rate_predicted < m.prev_rate_fact THEN 'down'
            WHEN m.rate_predicted = m.prev_rate_fact THEN 'no motion' END AS motion_predicted,
       CASE WHEN m.rate_fact > m.prev_rate_fact THEN 'up' WHEN m.rate_fact < m.prev_rate_fact THEN 'down'
            WHEN m.rate_fact = m.prev_rate_fact THEN 'no motion' END AS motion_fact,
       CASE WHEN m.rate_future > m.rate_fact THEN 'up' WHEN m.rate_future < m.rate_fact THEN 'down'
            WHEN m.rate_future = m.rate_fact THEN 'no motion' END AS motion_future,
       CAST(abs(m.rate_predicted - m.prev_rate_fact) * CAST(1000000 AS DECIMAL(22, 8)) AS DECIMAL(22, 8)) AS profit_predicted,
       CAST(m.prev_cur * CAST(m.rate_fact AS DECIMAL(22, 8)) + m.prev_base AS DECIMAL(22, 8)) AS profit_fact,
       CAST(abs(m.rate_future - m.rate_fact) * CAST(1000000 AS DECIMAL(22, 8)) AS DECIMAL(22, 8)) AS profit_future,
       m.currency
FROM masked m LEFT JOIN labels l ON l.currency = m.currency
