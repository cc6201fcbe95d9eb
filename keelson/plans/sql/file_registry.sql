-- One registry row per listed data file with lineage and its record count.
WITH files AS (
  SELECT DISTINCT s3_bucket, s3_key, e_tag, size_bytes FROM landed_objects
  WHERE s3_key LIKE '%.jsonl.gz'
    AND regexp_matches(s3_key, '(^|/)brand=([^/]*)/entity=([^/]*)/(.*)batch_id=([^/]*)/')
),
recs AS (
  SELECT s3_bucket, s3_key, count(*) AS n FROM (
    SELECT DISTINCT s3_bucket, s3_key, line_no FROM landed_lines
    WHERE s3_key LIKE '%.jsonl.gz' AND trim(line, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> ''
  ) GROUP BY ALL
)
SELECT f.s3_bucket, f.s3_key,
  regexp_extract(f.s3_key, '(^|/)brand=([^/]*)/entity=([^/]*)/(.*)batch_id=([^/]*)/', 2) AS brand_key,
  regexp_extract(f.s3_key, '(^|/)brand=([^/]*)/entity=([^/]*)/(.*)batch_id=([^/]*)/', 3) AS source_entity,
  regexp_extract(f.s3_key, '(^|/)brand=([^/]*)/entity=([^/]*)/(.*)batch_id=([^/]*)/', 5) AS batch_id,
  f.e_tag, f.size_bytes AS object_size_bytes, CAST(coalesce(r.n, 0) AS INTEGER) AS line_count, 'loaded' AS load_status
FROM files f LEFT JOIN recs r USING (s3_bucket, s3_key)
