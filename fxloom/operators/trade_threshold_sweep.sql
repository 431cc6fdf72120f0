-- Each threshold replayed on its own: deals, turnover and profit per currency.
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
, sizes AS (SELECT CAST(unnest([0, 0.001, 0.002, 0.005, 0.01, 0.02]) AS DECIMAL(6, 4)) AS threshold),
moves AS (
    SELECT p.*, n.rate_fact AS next_rate
    FROM positions p LEFT JOIN positions n ON n.currency = p.currency AND n.date_hour = p.date_hour + INTERVAL 1 HOUR
), dealt AS (
    SELECT *, coalesce(amount_cur <> 0 AND abs(rate_future - rate_fact) >= threshold * abs(rate_fact), false) AS deals
    FROM moves CROSS JOIN sizes
)
SELECT currency, threshold, count(*) FILTER (deals) AS n_deals,
       CAST(coalesce(sum(1000000 * CAST(abs(rate_fact) AS DECIMAL(22, 8))) FILTER (deals), 0) AS DECIMAL(32, 8)) AS turnover,
       CAST(coalesce(sum(amount_cur * CAST(next_rate - rate_fact AS DECIMAL(22, 8))) FILTER (deals), 0) AS DECIMAL(32, 8))
           AS profit
FROM dealt GROUP BY currency, threshold
