-- Rows, repeated rows and conflicting instants per UTC day of the tick table.
WITH t AS (
    SELECT timezone('UTC', datetime) AS datetime, currency, rate FROM rate_ticks
), total AS (
    SELECT CAST(datetime AS DATE) AS day, count(*) AS n_rows FROM t GROUP BY 1
), uniq AS (
    SELECT CAST(datetime AS DATE) AS day, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM t) GROUP BY 1
), conflicts AS (
    SELECT CAST(datetime AS DATE) AS day, count(*) AS n_conflicts FROM (
        SELECT datetime, currency FROM t WHERE currency IS NOT NULL AND rate IS NOT NULL
        GROUP BY datetime, currency HAVING count(DISTINCT rate) >= 2) GROUP BY 1
)
SELECT total.day, total.n_rows, total.n_rows - uniq.n_distinct AS n_repeats, coalesce(conflicts.n_conflicts, 0) AS n_conflicts
FROM total JOIN uniq ON uniq.day IS NOT DISTINCT FROM total.day
LEFT JOIN conflicts ON conflicts.day IS NOT DISTINCT FROM total.day
