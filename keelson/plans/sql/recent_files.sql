-- The 5 most recently landed data files.
WITH files AS (
  SELECT DISTINCT s3_bucket, s3_key, last_modified, regexp_extract(s3_key, '(^|/)brand=([^/]*)/entity=([^/]*)/(.*)batch_id=([^/]*)/', 5) AS batch_id FROM landed_objects
  WHERE s3_key LIKE '%.jsonl.gz' AND regexp_matches(s3_key, '(^|/)brand=([^/]*)/entity=([^/]*)/(.*)batch_id=([^/]*)/')
),
recs AS (
  SELECT s3_bucket, s3_key, count(*) AS n FROM (
    SELECT DISTINCT s3_bucket, s3_key, line_no FROM landed_lines WHERE s3_key LIKE '%.jsonl.gz' AND trim(line, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> ''
  ) GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY f.last_modified DESC, f.s3_bucket, f.s3_key) AS INTEGER) AS rank,
  f.s3_bucket, f.s3_key, f.batch_id, CAST(coalesce(r.n, 0) AS INTEGER) AS line_count, f.last_modified
FROM files f LEFT JOIN recs r USING (s3_bucket, s3_key)
ORDER BY f.last_modified DESC, f.s3_bucket, f.s3_key LIMIT 5
