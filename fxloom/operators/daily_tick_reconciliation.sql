-- Each distinct daily rate beside the last tick of its UTC day.
WITH d AS (
    SELECT DISTINCT date_trunc('day', timezone('UTC', date)) AS day, currency, rate AS daily_rate FROM daily_rates
    WHERE date IS NOT NULL AND currency IS NOT NULL AND rate IS NOT NULL
), c AS (
    SELECT currency, date_trunc('day', timezone('UTC', datetime)) AS day,
           first(rate ORDER BY datetime DESC, rate DESC) AS close_tick
    FROM rate_ticks WHERE datetime IS NOT NULL AND currency IS NOT NULL AND rate IS NOT NULL GROUP BY 1, 2
)
SELECT d.day, d.currency, d.daily_rate, c.close_tick,
       (CAST(c.close_tick AS DOUBLE) - CAST(d.daily_rate AS DOUBLE)) / CAST(d.daily_rate AS DOUBLE) AS rel_diff
FROM d LEFT JOIN c ON c.currency = d.currency AND c.day = d.day
