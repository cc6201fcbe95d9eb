-- Each batch's attempts folded into its current status, last error, file and completion.
SELECT batch_id, count(*) AS attempts,
  arg_max(status, (started_at, pull_run_id)) AS last_status,
  arg_max(error_message, (started_at, pull_run_id)) FILTER (WHERE error_message IS NOT NULL) AS last_error,
  arg_max(s3_key, (started_at, pull_run_id)) FILTER (WHERE s3_key IS NOT NULL) AS s3_key,
  CASE WHEN arg_max(status, (started_at, pull_run_id)) IN ('completed', 'failed', 'api_empty')
       THEN arg_max(completed_at, (started_at, pull_run_id)) END AS completed_at
FROM pull_attempts WHERE batch_id IS NOT NULL
GROUP BY batch_id
