-- Hours of the hourly series by source (own close, filled, daily fallback) per currency and month.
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
kinds AS (
    SELECT f.currency, f.date_hour, CASE WHEN c.currency IS NULL THEN 'filled' ELSE 'observed' END AS kind
    FROM filled f LEFT JOIN closes c ON c.currency = f.currency AND c.date_hour = f.date_hour
    UNION ALL SELECT currency, date_hour, 'fallback' FROM fallback
)
SELECT currency, CAST(date_trunc('month', date_hour) AS DATE) AS month,
       count(*) FILTER (WHERE kind = 'observed') AS n_observed,
       count(*) FILTER (WHERE kind = 'filled') AS n_filled,
       count(*) FILTER (WHERE kind = 'fallback') AS n_fallback
FROM kinds WHERE currency IS NOT NULL GROUP BY 1, 2
