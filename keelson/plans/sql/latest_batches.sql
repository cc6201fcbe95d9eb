-- The 20 newest batches.
SELECT CAST(row_number() OVER (ORDER BY started_at DESC, batch_id) AS INTEGER) AS rank,
  batch_id, brand_key, source_entity, run_type, status, api_record_count, started_at, completed_at
FROM batch_runs ORDER BY started_at DESC, batch_id LIMIT 20
