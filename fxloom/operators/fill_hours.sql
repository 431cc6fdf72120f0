-- Closes spread over the 24 hours of each observed currency-day, found with an as-of join.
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
)
SELECT date_hour, currency, rate FROM filled
