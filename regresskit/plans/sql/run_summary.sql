-- Per run: variant and k of its latest kept trial and statistics of its test errors.
WITH kept AS (
  SELECT * FROM trial_log
  WHERE status = 'ok'
    AND train_rmse IS NOT NULL AND NOT (lower(train_rmse::VARCHAR) LIKE '%nan')
    AND test_rmse IS NOT NULL AND NOT (lower(test_rmse::VARCHAR) LIKE '%nan')
  QUALIFY row_number() OVER (PARTITION BY run_id, seed ORDER BY recorded_at DESC, trial_id DESC) = 1
)
SELECT run_id,
       lower(trim(arg_max({'v': variant}, (recorded_at, trial_id)).v)) AS variant,
       arg_max({'k': k}, (recorded_at, trial_id)).k::INTEGER AS k,
       count(test_rmse)::BIGINT AS n, avg(test_rmse) AS mean, stddev_samp(test_rmse) AS stddev,
       min(test_rmse) AS min, max(test_rmse) AS max
FROM kept GROUP BY run_id
