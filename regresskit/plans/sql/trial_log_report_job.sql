-- Per normalised variant and k: runs, trials, test-error level, spread and tail, and time.
WITH kept AS (
  SELECT *, lower(trim(variant)) AS v FROM trial_log
  WHERE status = 'ok'
    AND train_rmse IS NOT NULL AND NOT (lower(train_rmse::VARCHAR) LIKE '%nan')
    AND test_rmse IS NOT NULL AND NOT (lower(test_rmse::VARCHAR) LIKE '%nan')
  QUALIFY row_number() OVER (PARTITION BY run_id, seed ORDER BY recorded_at DESC, trial_id DESC) = 1
)
SELECT v AS variant, k::INTEGER AS k, count(DISTINCT run_id)::BIGINT AS runs, count(*)::BIGINT AS trials,
       avg(test_rmse) AS mean_test_rmse, quantile_cont(test_rmse, 0.5) AS median_test_rmse,
       stddev_samp(test_rmse) AS stddev_test_rmse, max(test_rmse) AS max_test_rmse,
       avg(train_rmse) AS mean_train_rmse, avg(time_ms::DOUBLE) AS mean_time_ms,
       quantile_cont(time_ms::DOUBLE, 0.5) AS median_time_ms
FROM kept GROUP BY v, k
