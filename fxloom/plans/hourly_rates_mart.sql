-- Dense hourly mart for the month before 2024-02-29 23:30:00 UTC.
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
days AS (
    SELECT DISTINCT currency, date_trunc('day', date_hour) AS day FROM closes
), grid AS (
    SELECT d.currency, d.day, d.day + h * INTERVAL 1 HOUR AS date_hour
    FROM days d, range(24) r(h)
), closes_by_day AS (
    SELECT currency, date_trunc('day', date_hour) AS day, date_hour, rate,
           first_value(rate) OVER (PARTITION BY currency, date_trunc('day', date_hour) ORDER BY date_hour) AS first_rate
    FROM closes
), firsts AS (
    SELECT DISTINCT currency, day, first_rate FROM closes_by_day
), filled AS (
    SELECT g.date_hour, g.currency, CASE WHEN c.date_hour IS NULL THEN f.first_rate ELSE c.rate END AS rate
    FROM grid g
    ASOF LEFT JOIN closes_by_day c ON g.currency = c.currency AND g.day = c.day AND g.date_hour >= c.date_hour
    JOIN firsts f ON f.currency = g.currency AND f.day = g.day
),
daily AS (
    SELECT timezone('UTC', date) AS date, currency, rate FROM daily_rates WHERE date IS NOT NULL
),
tick_days AS (
    SELECT DISTINCT date_trunc('day', datetime) AS day FROM ticks
), fallback AS (
    SELECT date_trunc('day', d.date) + h * INTERVAL 1 HOUR AS date_hour, d.currency, d.rate
    FROM daily d, range(24) r(h)
    WHERE date_trunc('day', d.date) NOT IN (SELECT day FROM tick_days)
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
ids AS (
    SELECT currency, min(id) AS currency_id FROM currency_dim WHERE currency IS NOT NULL GROUP BY currency
), hours AS (
    SELECT * FROM filled UNION ALL SELECT * FROM fallback
)
SELECT h.date_hour, h.currency, i.currency_id, CAST(h.rate AS DECIMAL(13, 8)) AS rate,
       p.rate AS rate_predicted, f.rate_future
FROM hours h
LEFT JOIN ids i ON i.currency = h.currency
LEFT JOIN winners p ON p.currency = h.currency AND p.target_hour = h.date_hour
LEFT JOIN issued f ON f.currency = h.currency AND f.issue_hour = h.date_hour
WHERE h.date_hour BETWEEN TIMESTAMP '2024-02-29 23:30:00' - INTERVAL 1 MONTH AND TIMESTAMP '2024-02-29 23:30:00'
