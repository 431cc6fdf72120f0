-- Day-currency pairs stored more than once in the daily table.
WITH d AS (
    SELECT timezone('UTC', date) AS date, currency, rate FROM daily_rates WHERE date IS NOT NULL AND currency IS NOT NULL
)
SELECT date_trunc('day', date) AS day, currency, count(*) AS n_rows, count(DISTINCT rate) AS n_rates,
       min(rate) AS min_rate, max(rate) AS max_rate, count(*) FILTER (WHERE date <> date_trunc('day', date)) AS off_midnight
FROM d GROUP BY 1, 2 HAVING count(*) >= 2
