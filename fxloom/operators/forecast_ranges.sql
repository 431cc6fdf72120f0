-- Each winning forecast with the range that its currency's past misses, as known when it was issued, leave it in.
WITH closes AS (
    SELECT currency, date_trunc('hour', timezone('UTC', datetime)) AS date_hour, rate
    FROM rate_ticks WHERE datetime IS NOT NULL AND currency IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY currency, date_trunc('hour', timezone('UTC', datetime))
                               ORDER BY datetime DESC, rate DESC NULLS LAST) = 1
), winners AS (
    SELECT currency, date_trunc('hour', timezone('UTC', datetime_hour)) AS target_hour,
           timezone('UTC', datetime) AS issued_at, rate AS forecast
    FROM rate_forecasts
    WHERE datetime IS NOT NULL AND currency IS NOT NULL AND datetime_hour IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY currency, date_trunc('hour', timezone('UTC', datetime_hour))
                               ORDER BY datetime DESC, rate DESC NULLS LAST) = 1
), judged AS (
    SELECT w.*, c.rate AS actual, c.rate - w.forecast AS miss
    FROM winners w LEFT JOIN closes c ON c.currency = w.currency AND c.date_hour = w.target_hour
    WHERE w.forecast IS NOT NULL
), past AS (
    SELECT f.currency, f.target_hour, count(*) AS n_past, list_sort(list(p.miss)) AS misses
    FROM judged f JOIN judged p ON p.currency = f.currency AND p.issued_at < f.issued_at AND p.miss IS NOT NULL
         AND p.target_hour <= f.issued_at - INTERVAL 1 HOUR AND p.target_hour >= f.issued_at - INTERVAL 30 DAY
    GROUP BY f.currency, f.target_hour
), ranges AS (
    SELECT f.currency, f.target_hour, f.issued_at, f.forecast, coalesce(p.n_past, 0) AS n_past,
           f.forecast + p.misses[(5 * p.n_past + 99) // 100] AS low,
           f.forecast + p.misses[(95 * p.n_past + 99) // 100] AS high, f.actual
    FROM judged f LEFT JOIN past p ON p.currency = f.currency AND p.target_hour = f.target_hour
)
SELECT *, actual BETWEEN low AND high AS inside FROM ranges
