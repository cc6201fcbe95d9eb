-- A critical gap per failed pull window, resolved by a later covering completed batch.
WITH f AS (
  SELECT * FROM pull_attempts WHERE status = 'failed' AND requested_from IS NOT NULL AND requested_to IS NOT NULL
)
SELECT f.pull_run_id, f.source_system, f.brand_key, f.source_entity, f.requested_from AS gap_from, f.requested_to AS gap_to,
  'api_dumper_failed' AS reason_code, 'critical' AS severity, f.batch_id AS related_batch_id,
  (SELECT min(b.completed_at) FROM batch_runs b
    WHERE b.source_system = f.source_system AND b.brand_key = f.brand_key AND b.source_entity = f.source_entity
      AND b.status = 'completed' AND b.started_at > f.started_at
      AND b.requested_from <= f.requested_from AND b.requested_to >= f.requested_to) AS resolved_at
FROM f
