-- Delete permission and first skip reason of every gameTx batch.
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
),
counts AS (SELECT batch_id, count(*) AS raw_rows FROM raw GROUP BY ALL),
keyed AS (SELECT batch_id, count(*) AS keyed_rows FROM gk WHERE external_id IS NOT NULL AND external_id <> '' GROUP BY ALL),
rule AS (
  SELECT brand_key, source_entity, bool_and(enabled AND allow_delete_reconciliation) AS allows,
         arg_min(source_batch_date_field, rule_id) AS rule_date_field
  FROM batch_rules GROUP BY ALL
),
gate AS (
  SELECT batch_id, started_at, reason IS NULL AS may_delete, reason AS skip_reason FROM (
    SELECT b.batch_id, b.started_at,
      CASE WHEN b.run_type NOT IN ('createddate_snapshot', 'manual_replay_snapshot') THEN 'not_snapshot_run_type'
           WHEN b.requested_from IS NULL OR b.requested_to IS NULL THEN 'no_window'
           WHEN NOT b.is_complete_snapshot OR NOT b.pagination_complete THEN 'incomplete_snapshot'
           WHEN b.status IN ('failed', 'cancelled') THEN 'bad_status'
           WHEN r.allows IS NULL OR NOT r.allows THEN 'delete_not_allowed'
           WHEN b.date_field IS DISTINCT FROM r.rule_date_field THEN 'date_field_mismatch'
           WHEN coalesce(c.raw_rows, 0) = 0 THEN 'no_raw_rows'
           WHEN coalesce(k.keyed_rows, 0) = 0 THEN 'no_staged_rows' END AS reason
    FROM batch_runs b
    LEFT JOIN rule r ON r.brand_key = b.brand_key AND r.source_entity = b.source_entity
    LEFT JOIN counts c ON c.batch_id = b.batch_id
    LEFT JOIN keyed k ON k.batch_id = b.batch_id
    WHERE b.source_entity = 'gameTx'
  )
)
SELECT batch_id, may_delete, skip_reason FROM gate
