-- Every hour's positions joined with all moves of the 720 hours up to it; the k-th smallest loss.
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
, moves AS (
    SELECT p.currency, p.date_hour, CAST(p.rate_fact AS DOUBLE) / CAST(b.rate_fact AS DOUBLE) - 1 AS move
    FROM positions p JOIN positions b ON b.currency = p.currency AND b.date_hour = p.date_hour - INTERVAL 1 HOUR
    WHERE p.rate_fact > 0 AND b.rate_fact > 0
), losses AS (
    SELECT p.date_hour, m.date_hour AS scenario, -sum(CAST(p.amount_cur AS DOUBLE) * CAST(p.rate_fact AS DOUBLE) * m.move) AS loss
    FROM positions p JOIN moves m ON m.currency = p.currency AND m.date_hour <= p.date_hour
                                  AND m.date_hour > p.date_hour - INTERVAL 720 HOUR
    WHERE p.amount_cur <> 0 GROUP BY ALL
), ranked AS (
    SELECT date_hour, loss, row_number() OVER (PARTITION BY date_hour ORDER BY loss) AS k,
           count(*) OVER (PARTITION BY date_hour) AS n
    FROM losses
)
SELECT h.date_hour, count(r.k) AS n_scenarios, min(r.loss) FILTER (100 * r.k >= 95 * r.n) AS var_95,
       min(r.loss) FILTER (100 * r.k >= 99 * r.n) AS var_99
FROM (SELECT DISTINCT date_hour FROM positions WHERE amount_cur <> 0) h LEFT JOIN ranked r USING (date_hour)
GROUP BY h.date_hour
