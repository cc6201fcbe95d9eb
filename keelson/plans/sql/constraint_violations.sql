-- Control-table rows breaking enumeration, window-order, uniqueness or foreign-key rules.
SELECT DISTINCT * FROM (
  SELECT 'batch_runs' AS table_name, batch_id AS row_id, 'run_type_enum' AS rule FROM batch_runs
    WHERE run_type IS NULL OR run_type NOT IN ('incremental','incremental_current','createddate_snapshot','backfill','manual_replay','manual_replay_snapshot')
  UNION ALL SELECT 'batch_runs', batch_id, 'status_enum' FROM batch_runs
    WHERE status IS NULL OR status NOT IN ('created','pulling','s3_written','queued','processing','completed','failed','cancelled')
  UNION ALL SELECT 'batch_runs', batch_id, 'window_order' FROM batch_runs
    WHERE requested_from IS NOT NULL AND requested_to IS NOT NULL AND requested_from >= requested_to
  UNION ALL SELECT 'pull_attempts', CAST(pull_run_id AS VARCHAR), 'status_enum' FROM pull_attempts
    WHERE status IS NULL OR status NOT IN ('started','api_calling','api_success','api_empty','s3_writing','completed','failed')
  UNION ALL SELECT 'pull_attempts', CAST(pull_run_id AS VARCHAR), 'window_order' FROM pull_attempts
    WHERE requested_from IS NOT NULL AND requested_to IS NOT NULL AND requested_from >= requested_to
  UNION ALL SELECT 'pull_attempts', CAST(pull_run_id AS VARCHAR), 'foreign_key' FROM pull_attempts p
    WHERE batch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM batch_runs b WHERE b.batch_id = p.batch_id)
  UNION ALL SELECT 'feed_configs', CAST(config_id AS VARCHAR), 'unique_feed' FROM feed_configs
    WHERE (source_system, brand_key, source_entity) IN (SELECT (source_system, brand_key, source_entity) FROM feed_configs GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'batch_rules', CAST(rule_id AS VARCHAR), 'unique_feed' FROM batch_rules
    WHERE (source_system, brand_key, source_entity) IN (SELECT (source_system, brand_key, source_entity) FROM batch_rules GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'watermarks', CAST(watermark_id AS VARCHAR), 'unique_feed' FROM watermarks
    WHERE (source_system, brand_key, source_entity) IN (SELECT (source_system, brand_key, source_entity) FROM watermarks GROUP BY ALL HAVING count(*) > 1)
)
