-- Typed rows of the flat game layout.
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
routed AS (
  SELECT r.*, rt.adapter FROM raw r LEFT JOIN routes rt ON rt.brand_key = r.brand_key AND rt.source_entity = r.source_entity
),
checked AS (
  SELECT *, CASE WHEN NOT is_json THEN 'invalid_json'
                 WHEN adapter IS NULL THEN 'unrouted'
                 WHEN (adapter = 'flat_game_tx' AND (json_extract_string(payload, '$.TransactionID') IS NULL OR trim(json_extract_string(payload, '$.TransactionID'), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '')) OR (adapter = 'nested_game_tx' AND (json_extract_string(payload, '$.id') IS NULL OR trim(json_extract_string(payload, '$.id'), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '')) OR (adapter = 'sample_game_tx' AND (json_extract_string(payload, '$.externalId') IS NULL OR trim(json_extract_string(payload, '$.externalId'), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '')) OR (adapter = 'wallet_tx' AND (json_extract_string(payload, '$.reference_id') IS NULL OR trim(json_extract_string(payload, '$.reference_id'), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '')) OR (adapter = 'players' AND (json_extract_string(payload, '$.player_username') IS NULL OR trim(json_extract_string(payload, '$.player_username'), chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) = '')) THEN 'missing_key'
                 WHEN (adapter = 'flat_game_tx' AND ((json_extract_string(payload, '$.TotalStakes') IS NOT NULL AND json_extract_string(payload, '$.TotalStakes') <> '' AND (CASE WHEN regexp_matches(json_extract_string(payload, '$.TotalStakes'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(payload, '$.TotalStakes') AS DECIMAL(18,4)) END) IS NULL) OR (json_extract_string(payload, '$.TotalWins') IS NOT NULL AND json_extract_string(payload, '$.TotalWins') <> '' AND (CASE WHEN regexp_matches(json_extract_string(payload, '$.TotalWins'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(payload, '$.TotalWins') AS DECIMAL(18,4)) END) IS NULL))) OR (adapter = 'nested_game_tx' AND ((json_extract_string(payload, '$.bet') IS NOT NULL AND json_extract_string(payload, '$.bet') <> '' AND (CASE WHEN regexp_matches(json_extract_string(payload, '$.bet'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(payload, '$.bet') AS DECIMAL(18,4)) END) IS NULL) OR (json_extract_string(payload, '$.validBet') IS NOT NULL AND json_extract_string(payload, '$.validBet') <> '' AND (CASE WHEN regexp_matches(json_extract_string(payload, '$.validBet'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(payload, '$.validBet') AS DECIMAL(18,4)) END) IS NULL) OR (json_extract_string(payload, '$.payout') IS NOT NULL AND json_extract_string(payload, '$.payout') <> '' AND (CASE WHEN regexp_matches(json_extract_string(payload, '$.payout'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(payload, '$.payout') AS DECIMAL(18,4)) END) IS NULL))) OR (adapter = 'sample_game_tx' AND ((json_extract_string(payload, '$.betAmount') IS NOT NULL AND json_extract_string(payload, '$.betAmount') <> '' AND (CASE WHEN regexp_matches(json_extract_string(payload, '$.betAmount'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(payload, '$.betAmount') AS DECIMAL(18,4)) END) IS NULL) OR (json_extract_string(payload, '$.payout') IS NOT NULL AND json_extract_string(payload, '$.payout') <> '' AND (CASE WHEN regexp_matches(json_extract_string(payload, '$.payout'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(payload, '$.payout') AS DECIMAL(18,4)) END) IS NULL))) OR (adapter = 'wallet_tx' AND ((json_extract_string(payload, '$.amount') IS NOT NULL AND json_extract_string(payload, '$.amount') <> '' AND (CASE WHEN regexp_matches(json_extract_string(payload, '$.amount'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(payload, '$.amount') AS DECIMAL(18,4)) END) IS NULL))) OR (adapter = 'players' AND ((json_extract_string(payload, '$.wallet_balance') IS NOT NULL AND json_extract_string(payload, '$.wallet_balance') <> '' AND (CASE WHEN regexp_matches(json_extract_string(payload, '$.wallet_balance'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(payload, '$.wallet_balance') AS DECIMAL(18,4)) END) IS NULL))) THEN 'bad_amount'
                 WHEN (adapter = 'flat_game_tx' AND (CASE WHEN regexp_matches(json_extract_string(payload, '$.GameDate'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(json_extract_string(payload, '$.GameDate') AS TIMESTAMPTZ) END) IS NULL) OR (adapter = 'nested_game_tx' AND (CASE WHEN regexp_matches(json_extract_string(payload, '$.dateTimeCreated'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(json_extract_string(payload, '$.dateTimeCreated') AS TIMESTAMPTZ) END) IS NULL) OR (adapter = 'sample_game_tx' AND (CASE WHEN regexp_matches(json_extract_string(payload, '$.createdDate'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(json_extract_string(payload, '$.createdDate') AS TIMESTAMPTZ) END) IS NULL) OR (adapter = 'wallet_tx' AND (CASE WHEN regexp_matches(json_extract_string(payload, '$.source_created_at'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(json_extract_string(payload, '$.source_created_at') AS TIMESTAMPTZ) END) IS NULL) OR (adapter = 'players' AND (CASE WHEN regexp_matches(json_extract_string(payload, '$.registeredDate'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(json_extract_string(payload, '$.registeredDate') AS TIMESTAMPTZ) END) IS NULL) THEN 'bad_timestamp' END AS reason_code
  FROM routed
),
game AS (
  SELECT s3_bucket, s3_key, line_no, batch_id, brand_key, reason_code,
    CASE adapter WHEN 'nested_game_tx' THEN json_extract_string(payload, '$.platform.name') WHEN 'sample_game_tx' THEN json_extract_string(payload, '$.platform') END AS platform,
    CASE adapter WHEN 'flat_game_tx' THEN json_extract_string(payload, '$.TransactionID') WHEN 'nested_game_tx' THEN json_extract_string(payload, '$.id') WHEN 'sample_game_tx' THEN json_extract_string(payload, '$.externalId') END AS external_id,
    CASE adapter WHEN 'nested_game_tx' THEN json_extract_string(payload, '$.vendorRoundId') END AS round_id,
    CASE adapter WHEN 'flat_game_tx' THEN lower(trim(json_extract_string(payload, '$.PlayerAccount'), ' ')) WHEN 'nested_game_tx' THEN lower(trim(json_extract_string(payload, '$.member.name'), ' ')) WHEN 'sample_game_tx' THEN lower(trim(json_extract_string(payload, '$.username'), ' ')) END AS player_username,
    CASE adapter WHEN 'flat_game_tx' THEN json_extract_string(payload, '$.GameProvider') WHEN 'nested_game_tx' THEN json_extract_string(payload, '$.game.provider') END AS provider_name,
    CASE adapter WHEN 'flat_game_tx' THEN json_extract_string(payload, '$.GameName') WHEN 'nested_game_tx' THEN json_extract_string(payload, '$.game.name') END AS game_name,
    CASE adapter WHEN 'nested_game_tx' THEN json_extract_string(payload, '$.game.type') END AS game_type,
    CASE adapter WHEN 'flat_game_tx' THEN CASE WHEN regexp_matches(json_extract_string(payload, '$.TotalStakes'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(payload, '$.TotalStakes') AS DECIMAL(18,4)) END WHEN 'nested_game_tx' THEN CASE WHEN regexp_matches(json_extract_string(payload, '$.bet'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(payload, '$.bet') AS DECIMAL(18,4)) END WHEN 'sample_game_tx' THEN CASE WHEN regexp_matches(json_extract_string(payload, '$.betAmount'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(payload, '$.betAmount') AS DECIMAL(18,4)) END END AS bet_amount,
    CASE adapter WHEN 'nested_game_tx' THEN CASE WHEN regexp_matches(json_extract_string(payload, '$.validBet'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(payload, '$.validBet') AS DECIMAL(18,4)) END END AS valid_bet,
    CASE adapter WHEN 'flat_game_tx' THEN CASE WHEN regexp_matches(json_extract_string(payload, '$.TotalWins'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(payload, '$.TotalWins') AS DECIMAL(18,4)) END WHEN 'nested_game_tx' THEN CASE WHEN regexp_matches(json_extract_string(payload, '$.payout'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(payload, '$.payout') AS DECIMAL(18,4)) END WHEN 'sample_game_tx' THEN CASE WHEN regexp_matches(json_extract_string(payload, '$.payout'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(payload, '$.payout') AS DECIMAL(18,4)) END END AS payout_amount,
    CASE adapter WHEN 'flat_game_tx' THEN CASE WHEN regexp_matches(json_extract_string(payload, '$.GameDate'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(json_extract_string(payload, '$.GameDate') AS TIMESTAMPTZ) END WHEN 'nested_game_tx' THEN CASE WHEN regexp_matches(json_extract_string(payload, '$.dateTimeCreated'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(json_extract_string(payload, '$.dateTimeCreated') AS TIMESTAMPTZ) END WHEN 'sample_game_tx' THEN CASE WHEN regexp_matches(json_extract_string(payload, '$.createdDate'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(json_extract_string(payload, '$.createdDate') AS TIMESTAMPTZ) END END AS source_created_at,
    CASE adapter WHEN 'flat_game_tx' THEN CASE WHEN regexp_matches(json_extract_string(payload, '$.UpdateDateTime'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(json_extract_string(payload, '$.UpdateDateTime') AS TIMESTAMPTZ) END WHEN 'nested_game_tx' THEN CASE WHEN regexp_matches(json_extract_string(payload, '$.dateTimeLastUpdated'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(json_extract_string(payload, '$.dateTimeLastUpdated') AS TIMESTAMPTZ) END WHEN 'sample_game_tx' THEN CASE WHEN regexp_matches(json_extract_string(payload, '$.settledDate'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(json_extract_string(payload, '$.settledDate') AS TIMESTAMPTZ) END END AS source_updated_at
  FROM checked WHERE is_json AND source_entity = 'gameTx' AND adapter IN ('flat_game_tx', 'nested_game_tx', 'sample_game_tx')
)
SELECT g.* EXCLUDE (reason_code) FROM game g JOIN checked c USING (s3_bucket, s3_key, line_no) WHERE c.adapter = 'flat_game_tx'
