-- Lineage parsed from each listed key; unmatched keys keep a row with NULLs.
WITH k AS (SELECT DISTINCT s3_bucket, s3_key FROM landed_objects),
m AS (
  SELECT s3_bucket, s3_key,
         regexp_matches(s3_key, '(^|/)brand=([^/]*)/entity=([^/]*)/(.*)batch_id=([^/]*)/') AS matched
  FROM k
)
SELECT s3_bucket, s3_key,
  CASE WHEN matched THEN regexp_extract(s3_key, '(^|/)brand=([^/]*)/entity=([^/]*)/(.*)batch_id=([^/]*)/', 2) END AS brand_key,
  CASE WHEN matched THEN regexp_extract(s3_key, '(^|/)brand=([^/]*)/entity=([^/]*)/(.*)batch_id=([^/]*)/', 3) END AS source_entity,
  CASE WHEN matched AND regexp_matches(s3_key, '/run_type=([^/]*)/') THEN regexp_extract(s3_key, '/run_type=([^/]*)/', 1) END AS run_type,
  CASE WHEN matched THEN regexp_extract(s3_key, '(^|/)brand=([^/]*)/entity=([^/]*)/(.*)batch_id=([^/]*)/', 5) END AS batch_id,
  matched,
  s3_key LIKE '%/manifest.json' AS is_manifest
FROM m
