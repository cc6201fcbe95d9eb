-- Effective pull settings of every enabled feed.
SELECT c.source_system, c.brand_key, c.source_entity, c.default_run_type AS run_type,
  coalesce(r.source_batch_date_field, 'createdDate') AS date_field,
  coalesce(r.allow_delete_reconciliation, false) AS allow_delete,
  c.pull_frequency_minutes, c.overlap_minutes, c.safety_delay_minutes, c.s3_bucket, c.s3_prefix
FROM feed_configs c LEFT JOIN batch_rules r USING (source_system, brand_key, source_entity)
WHERE c.enabled
