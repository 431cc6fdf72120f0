-- Problems of the currency dimension, one row per row and problem.
WITH d AS (SELECT *, count(*) OVER (PARTITION BY currency) AS n_code, count(*) OVER (PARTITION BY id) AS n_id FROM currency_dim)
SELECT id, currency, 'null_code' AS problem FROM d WHERE currency IS NULL
UNION ALL SELECT id, currency, 'bad_code' FROM d WHERE currency IS NOT NULL AND NOT regexp_full_match(currency, '[A-Z]{3}')
UNION ALL SELECT id, currency, 'duplicate_code' FROM d WHERE currency IS NOT NULL AND n_code > 1
UNION ALL SELECT id, currency, 'null_flag' FROM d WHERE is_basic IS NULL
UNION ALL SELECT id, currency, 'null_scale' FROM d WHERE scale IS NULL
UNION ALL SELECT id, currency, 'bad_scale' FROM d WHERE scale <= 0
UNION ALL SELECT id, currency, 'duplicate_id' FROM d WHERE id IS NOT NULL AND n_id > 1
UNION ALL SELECT CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), 'base_count'
          FROM (SELECT count(*) FILTER (WHERE is_basic) AS n FROM currency_dim) WHERE n <> 1
