-- Every deal with its first losing tick of the next hour, found by a join with all its ticks.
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
, opened AS (
    SELECT p.currency, p.date_hour, p.amount_cur, p.rate_fact, n.rate_fact AS next_rate
    FROM positions p JOIN positions n ON n.currency = p.currency AND n.date_hour = p.date_hour + INTERVAL 1 HOUR
    WHERE p.amount_cur <> 0 AND n.rate_fact IS NOT NULL
), stops AS (
    SELECT o.currency, o.date_hour, t.datetime, t.rate
    FROM opened o JOIN ticks t ON t.currency = o.currency AND date_trunc('hour', t.datetime) = o.date_hour + INTERVAL 1 HOUR
    WHERE sign(o.amount_cur) * (t.rate - o.rate_fact) <= -0.002 * abs(o.rate_fact)
    QUALIFY row_number() OVER (PARTITION BY o.currency, o.date_hour ORDER BY t.datetime, o.amount_cur * CAST(t.rate AS DOUBLE)) = 1
)
SELECT o.currency, o.date_hour, CAST(o.amount_cur AS BIGINT) AS position, o.rate_fact, s.datetime AS stopped_at,
       coalesce(s.rate, o.next_rate) AS exit_rate,
       CAST(o.amount_cur * CAST(coalesce(s.rate, o.next_rate) - o.rate_fact AS DECIMAL(22, 8)) AS DECIMAL(22, 8)) AS profit,
       CAST(o.amount_cur * CAST(o.next_rate - o.rate_fact AS DECIMAL(22, 8)) AS DECIMAL(22, 8)) AS profit_held
FROM opened o LEFT JOIN stops s ON s.currency = o.currency AND s.date_hour = o.date_hour
