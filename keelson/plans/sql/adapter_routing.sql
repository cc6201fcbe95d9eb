-- The enabled route of every raw record's brand and entity.
WITH recs AS (
  SELECT DISTINCT l.s3_bucket, l.s3_key, l.line_no, trim(l.line, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS payload
  FROM landed_lines l
  WHERE l.s3_key LIKE '%.jsonl.gz' AND trim(l.line, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) <> ''
    AND EXISTS (SELECT 1 FROM landed_objects o WHERE o.s3_bucket = l.s3_bucket AND o.s3_key = l.s3_key)
    AND regexp_matches(l.s3_key, '(^|/)brand=([^/]*)/entity=([^/]*)/(.*)batch_id=([^/]*)/')
),
raw AS (
  SELECT recs.*,
    regexp_extract(s3_key, '(^|/)brand=([^/]*)/entity=([^/]*)/(.*)batch_id=([^/]*)/', 2) AS brand_key,
    regexp_extract(s3_key, '(^|/)brand=([^/]*)/entity=([^/]*)/(.*)batch_id=([^/]*)/', 3) AS source_entity,
    regexp_extract(s3_key, '(^|/)brand=([^/]*)/entity=([^/]*)/(.*)batch_id=([^/]*)/', 5) AS batch_id,
    CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_json
  FROM recs
),
routes AS (
  SELECT brand_key, source_entity, min(adapter) AS adapter FROM adapter_routes WHERE enabled GROUP BY ALL
),
gk AS (
  SELECT r.batch_id, r.brand_key, r.s3_key, r.line_no,
    CASE rt.adapter WHEN 'nested_game_tx' THEN json_extract_string(r.payload, '$.platform.name')
                    WHEN 'sample_game_tx' THEN json_extract_string(r.payload, '$.platform') END AS platform,
    CASE rt.adapter WHEN 'flat_game_tx' THEN json_extract_string(r.payload, '$.TransactionID')
                    WHEN 'nested_game_tx' THEN json_extract_string(r.payload, '$.id')
                    WHEN 'sample_game_tx' THEN json_extract_string(r.payload, '$.externalId') END AS external_id
  FROM raw r JOIN routes rt ON rt.brand_key = r.brand_key AND rt.source_entity = 'gameTx'
  WHERE r.is_json
)
SELECT r.s3_bucket, r.s3_key, r.line_no, r.brand_key, r.source_entity, rt.adapter, rt.adapter IS NOT NULL AS routed
FROM raw r LEFT JOIN routes rt ON rt.brand_key = r.brand_key AND rt.source_entity = r.source_entity
