-- The tick table after all but the closing tick of each currency-hour before March 2024 have moved to the archive.
WITH ticks AS (SELECT timezone('UTC', datetime) AS datetime, currency, rate FROM rate_ticks)
SELECT datetime, currency, rate FROM ticks
WHERE datetime IS NULL OR currency IS NULL OR datetime >= TIMESTAMP '2024-03-01'
UNION ALL (
    SELECT datetime, currency, rate FROM ticks WHERE currency IS NOT NULL AND datetime < TIMESTAMP '2024-03-01'
    QUALIFY row_number() OVER (PARTITION BY currency, date_trunc('hour', datetime)
                               ORDER BY datetime DESC, rate DESC NULLS LAST) = 1)
