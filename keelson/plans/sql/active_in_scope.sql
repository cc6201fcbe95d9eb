-- Active final rows inside each snapshot batch's brand and half-open window.
SELECT b.batch_id, f.id, f.creation_date
FROM batch_runs b JOIN final_game_tx f
  ON f.brand = b.brand_key AND f.creation_date >= b.requested_from AND f.creation_date < b.requested_to
WHERE b.source_entity = 'gameTx' AND b.run_type IN ('createddate_snapshot', 'manual_replay_snapshot')
  AND b.requested_from IS NOT NULL AND b.requested_to IS NOT NULL
  AND NOT f.is_source_deleted
