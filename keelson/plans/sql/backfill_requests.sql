-- One pending backfill per failed feed window, from its earliest failure.
SELECT source_system, brand_key, source_entity, requested_from AS backfill_from, requested_to AS backfill_to,
  'pending' AS status, 10 AS priority, 'API Dumper failed; needs rerun' AS reason,
  arg_min(batch_id, (started_at, pull_run_id)) AS batch_id,
  arg_min(error_message, (started_at, pull_run_id)) AS error_message
FROM pull_attempts WHERE status = 'failed' AND requested_from IS NOT NULL AND requested_to IS NOT NULL
GROUP BY source_system, brand_key, source_entity, requested_from, requested_to
