-- Pull configurations ordered by brand, entity and source system (byte order).
SELECT CAST(row_number() OVER (ORDER BY brand_key COLLATE C, source_entity COLLATE C, source_system COLLATE C, config_id) AS INTEGER) AS rank,
  source_system, brand_key, source_entity, enabled, pull_frequency_minutes, default_run_type
FROM feed_configs
