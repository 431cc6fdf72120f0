-- Open, high, low, close and tick count per currency-hour.
WITH t AS (
    SELECT timezone('UTC', datetime) AS datetime, currency, rate FROM rate_ticks
    WHERE datetime IS NOT NULL AND currency IS NOT NULL AND rate IS NOT NULL
)
SELECT date_trunc('hour', datetime) AS date_hour, currency,
       first(rate ORDER BY datetime, rate) AS open, max(rate) AS high, min(rate) AS low,
       first(rate ORDER BY datetime DESC, rate DESC) AS close, count(*) AS n_ticks
FROM t GROUP BY 1, 2
