-- The latest valid trial of each (run_id, seed) in the fixed results layout.
SELECT run_id, train_rmse AS TRAIN_RMSE, test_rmse AS TEST_RMSE, time_ms AS TIME, seed::INTEGER AS SEED
FROM trial_log
WHERE status = 'ok'
  AND train_rmse IS NOT NULL AND NOT (lower(train_rmse::VARCHAR) LIKE '%nan')
  AND test_rmse IS NOT NULL AND NOT (lower(test_rmse::VARCHAR) LIKE '%nan')
QUALIFY row_number() OVER (PARTITION BY run_id, seed ORDER BY recorded_at DESC, trial_id DESC) = 1
