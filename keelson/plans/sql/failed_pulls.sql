-- Failed pull attempts, newest first.
SELECT CAST(row_number() OVER (ORDER BY started_at DESC, pull_run_id DESC) AS INTEGER) AS rank,
  pull_run_id, batch_id, brand_key, source_entity, requested_from, requested_to, error_message, started_at
FROM pull_attempts WHERE status = 'failed'
