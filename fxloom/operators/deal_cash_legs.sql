-- Cash legs of each backtest row; the previous hour is found by a self-join.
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
)
SELECT d.date_hour, d.currency,
       CAST(p.amount_cur AS BIGINT) AS prev_in_cur, p.amount_base AS prev_in_base,
       CAST(-p.amount_cur AS BIGINT) AS prev_out_cur,
       CAST(p.amount_cur * CAST(d.rate_fact AS DECIMAL(22, 8)) AS DECIMAL(22, 8)) AS prev_out_base,
       CAST(d.amount_cur AS BIGINT) AS next_cur, d.amount_base AS next_base
FROM positions d
LEFT JOIN positions p ON p.currency = d.currency AND p.date_hour = d.date_hour - INTERVAL 1 HOUR
