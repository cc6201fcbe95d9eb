-- Watermarks moved to the newest successfully landed window, never backwards.
WITH ok AS (
  SELECT * FROM batch_runs
  WHERE status IN ('s3_written', 'queued', 'processing', 'completed') AND s3_key IS NOT NULL
    AND requested_from IS NOT NULL AND requested_to IS NOT NULL
),
best AS (
  SELECT source_system, brand_key, source_entity,
    arg_max(requested_from, (requested_to, started_at, batch_id)) AS c_from,
    max(requested_to) AS c_to,
    arg_max(batch_id, (requested_to, started_at, batch_id)) AS c_batch,
    arg_max(s3_key, (requested_to, started_at, batch_id)) AS c_key
  FROM ok GROUP BY ALL
),
j AS (
  SELECT coalesce(w.source_system, b.source_system) AS source_system, coalesce(w.brand_key, b.brand_key) AS brand_key,
    coalesce(w.source_entity, b.source_entity) AS source_entity, w.last_successful_from, w.last_successful_to,
    w.last_batch_id, w.last_s3_key, b.c_from, b.c_to, b.c_batch, b.c_key,
    b.c_to IS NOT NULL AND (w.last_successful_to IS NULL OR b.c_to > w.last_successful_to) AS move
  FROM watermarks w FULL OUTER JOIN best b USING (source_system, brand_key, source_entity)
)
SELECT source_system, brand_key, source_entity,
  CASE WHEN move THEN c_from ELSE last_successful_from END AS last_successful_from,
  CASE WHEN move THEN c_to ELSE last_successful_to END AS last_successful_to,
  CASE WHEN move THEN c_batch ELSE last_batch_id END AS last_batch_id,
  CASE WHEN move THEN c_key ELSE last_s3_key END AS last_s3_key
FROM j
