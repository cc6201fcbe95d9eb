-- Ranked pending backfills not covered by a resolved gap.
WITH fails AS (
  SELECT * FROM pull_attempts WHERE status = 'failed' AND requested_from IS NOT NULL AND requested_to IS NOT NULL
),
gaps AS (
  SELECT f.pull_run_id, f.source_system, f.brand_key, f.source_entity, f.requested_from AS gap_from, f.requested_to AS gap_to,
    f.batch_id AS related_batch_id,
    (SELECT min(b.completed_at) FROM batch_runs b
      WHERE b.source_system = f.source_system AND b.brand_key = f.brand_key AND b.source_entity = f.source_entity
        AND b.status = 'completed' AND b.started_at > f.started_at
        AND b.requested_from <= f.requested_from AND b.requested_to >= f.requested_to) AS resolved_at
  FROM fails f
),
req AS (
  SELECT source_system, brand_key, source_entity, requested_from AS backfill_from, requested_to AS backfill_to, 10 AS priority,
    min(started_at) AS requested_at
  FROM fails GROUP BY ALL
),
todo AS (
  SELECT * FROM req r WHERE NOT EXISTS (
    SELECT 1 FROM gaps g WHERE g.resolved_at IS NOT NULL AND g.source_system = r.source_system AND g.brand_key = r.brand_key
      AND g.source_entity = r.source_entity AND g.gap_from = r.backfill_from AND g.gap_to = r.backfill_to)
)
SELECT CAST(row_number() OVER (ORDER BY priority, requested_at, brand_key, source_entity, backfill_from, source_system, backfill_to) AS INTEGER) AS rank,
  source_system, brand_key, source_entity, backfill_from, backfill_to, priority
FROM todo
