-- Every currency's positions replayed at every shift, by joining all pairs of its hours.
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
, steps AS (
    SELECT p.currency, sign(p.amount_cur) AS side, n.rate_fact - p.rate_fact AS move,
           row_number() OVER (PARTITION BY p.currency ORDER BY p.date_hour) - 1 AS i,
           count(*) OVER (PARTITION BY p.currency) AS n
    FROM positions p JOIN positions n ON n.currency = p.currency AND n.date_hour = p.date_hour + INTERVAL 1 HOUR
    WHERE p.rate_fact IS NOT NULL AND n.rate_fact IS NOT NULL
), shifts AS (
    SELECT a.currency, a.n, (b.i - a.i + a.n) % a.n AS k, sum(CAST(b.side AS INTEGER) * CAST(a.move AS DECIMAL(22, 8))) AS profit
    FROM steps a JOIN steps b ON b.currency = a.currency GROUP BY ALL
), actual AS (SELECT currency, profit FROM shifts WHERE k = 0)
SELECT currency, n AS n_hours, CAST(1000000 * any_value(a.profit) AS DECIMAL(32, 8)) AS profit,
       count(*) FILTER (k > 0 AND s.profit >= a.profit) AS n_as_good,
       (count(*) FILTER (k > 0 AND s.profit >= a.profit) + 1) / n AS p_value
FROM shifts s JOIN actual a USING (currency) GROUP BY currency, n
