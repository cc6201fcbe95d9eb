-- Current delete marks of final rows named by gameTx delete events.
SELECT f.id, f.brand, f.external_id, f.is_source_deleted, f.source_deleted_at, f.source_delete_reason
FROM final_game_tx f
WHERE EXISTS (
  SELECT 1 FROM change_events e
  WHERE e.op = 'd' AND e.source_entity = 'gameTx' AND e.brand_key = f.brand
    AND json_extract_string(e.payload, '$.external_id') = f.external_id)
