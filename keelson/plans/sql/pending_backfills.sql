-- Pending backfill requests by priority, then age.
WITH req AS (
  SELECT source_system, brand_key, source_entity, requested_from AS backfill_from, requested_to AS backfill_to, 10 AS priority,
    min(started_at) AS requested_at
  FROM pull_attempts WHERE status = 'failed' AND requested_from IS NOT NULL AND requested_to IS NOT NULL
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY priority, requested_at, brand_key, source_entity, backfill_from, backfill_to, source_system) AS INTEGER) AS rank,
  brand_key, source_entity, backfill_from, backfill_to, priority, requested_at
FROM req
