-- Empty watermarks for enabled feeds that have none.
SELECT DISTINCT c.source_system, c.brand_key, c.source_entity,
  CAST(NULL AS TIMESTAMPTZ) AS last_successful_from, CAST(NULL AS TIMESTAMPTZ) AS last_successful_to,
  CAST(NULL AS VARCHAR) AS last_batch_id
FROM feed_configs c
WHERE c.enabled AND NOT EXISTS (
  SELECT 1 FROM watermarks w WHERE w.source_system = c.source_system AND w.brand_key = c.brand_key AND w.source_entity = c.source_entity)
