-- All watermarks, most recently moved first.
SELECT CAST(row_number() OVER (ORDER BY updated_at DESC, watermark_id) AS INTEGER) AS rank,
  watermark_id, source_system, brand_key, source_entity, last_successful_from, last_successful_to, last_batch_id, updated_at
FROM watermarks
