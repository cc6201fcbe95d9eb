-- Active final rows named by a gameTx delete event, with the smallest matching sequence.
WITH d AS (
  SELECT DISTINCT brand_key, sequence, event_time,
    json_extract_string(payload, '$.platform') AS platform, json_extract_string(payload, '$.external_id') AS external_id
  FROM change_events WHERE op = 'd' AND source_entity = 'gameTx'
)
SELECT f.id, min(d.sequence) AS sequence, arg_min(d.event_time, d.sequence) AS event_time, 'cdc_delete_event' AS delete_reason
FROM final_game_tx f JOIN d
  ON d.brand_key = f.brand AND coalesce(d.platform, '') = coalesce(f.platform, '') AND d.external_id = f.external_id
WHERE NOT f.is_source_deleted
GROUP BY f.id
