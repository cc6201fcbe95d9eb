-- Enabled feeds with their rule and watermark; a disabled rule drops the feed.
SELECT c.source_system, c.brand_key, c.source_entity, c.pull_frequency_minutes, c.overlap_minutes,
  c.safety_delay_minutes, c.default_run_type, c.s3_bucket, r.source_batch_date_field,
  r.allow_delete_reconciliation, r.rolling_lookback_days, r.lookback_slice_minutes,
  w.last_successful_to, w.last_batch_id
FROM feed_configs c
LEFT JOIN batch_rules r USING (source_system, brand_key, source_entity)
LEFT JOIN watermarks w USING (source_system, brand_key, source_entity)
WHERE c.enabled AND coalesce(r.enabled, true)
