-- Landed manifests against the long-layout data files of their batch.
WITH m AS (
  SELECT l.s3_bucket, l.s3_key, string_agg(l.line, chr(10) ORDER BY l.line_no) AS content
  FROM (SELECT DISTINCT s3_bucket, s3_key, line_no, line FROM landed_lines WHERE s3_key LIKE '%/manifest.json') l
  WHERE EXISTS (SELECT 1 FROM landed_objects o WHERE o.s3_bucket = l.s3_bucket AND o.s3_key = l.s3_key)
  GROUP BY l.s3_bucket, l.s3_key
),
mp AS (
  SELECT coalesce(CASE WHEN json_valid(content) THEN json_extract_string(content, '$.internal_batch_id') END,
                  regexp_extract(s3_key, '(^|/)brand=([^/]*)/entity=([^/]*)/(.*)batch_id=([^/]*)/', 5)) AS batch_id,
    CASE WHEN json_valid(content) THEN TRY_CAST(json_extract_string(content, '$.record_count') AS BIGINT) END AS manifest_count,
    CASE WHEN json_valid(content) THEN TRY_CAST(json_extract(content, '$.is_complete_snapshot') AS BOOLEAN) END AS complete,
    CASE WHEN json_valid(content) THEN TRY_CAST(json_extract(content, '$.pagination_complete') AS BOOLEAN) END AS paged
  FROM m
),
mb AS (SELECT batch_id, max(manifest_count) AS manifest_count, bool_or(complete) AS complete, bool_and(paged) AS paged FROM mp WHERE batch_id IS NOT NULL GROUP BY ALL),
files AS (
  SELECT DISTINCT s3_bucket, s3_key, regexp_extract(s3_key, '(^|/)brand=([^/]*)/entity=([^/]*)/(.*)batch_id=([^/]*)/', 5) AS batch_id FROM landed_objects
  WHERE s3_key LIKE '%.jsonl.gz' AND s3_key LIKE '%/date_field=%' AND regexp_matches(s3_key, '(^|/)brand=([^/]*)/entity=([^/]*)/(.*)batch_id=([^/]*)/')
),
recs AS (
  SELECT s3_bucket, s3_key, count(*) AS n FROM (
    SELECT DISTINCT s3_bucket, s3_key, line_no FROM landed_lines WHERE s3_key LIKE '%.jsonl.gz' AND trim(line, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> ''
  ) GROUP BY ALL
),
fb AS (SELECT f.batch_id, CAST(sum(coalesce(r.n, 0)) AS BIGINT) AS landed_count FROM files f LEFT JOIN recs r USING (s3_bucket, s3_key) GROUP BY ALL)
SELECT coalesce(mb.batch_id, fb.batch_id) AS batch_id, mb.manifest_count, coalesce(fb.landed_count, 0) AS landed_count,
  CASE WHEN mb.batch_id IS NULL THEN 'missing_manifest' WHEN fb.batch_id IS NULL THEN 'missing_data'
       WHEN mb.manifest_count IS DISTINCT FROM fb.landed_count THEN 'count_mismatch'
       WHEN coalesce(mb.complete, false) AND NOT coalesce(mb.paged, true) THEN 'flag_mismatch' ELSE 'ok' END AS status
FROM mb FULL OUTER JOIN fb ON mb.batch_id = fb.batch_id
