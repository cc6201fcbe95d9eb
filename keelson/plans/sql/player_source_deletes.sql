WITH listed AS (
    SELECT batch_id, lower(trim(json_extract_string(line, '$.player_username'))) AS username
    FROM (
        SELECT batch_id, trim(unnest(lines), E' \t\r\n') AS line
        FROM player_snapshots
        WHERE run_type IN ('createddate_snapshot', 'manual_replay_snapshot') AND is_complete_snapshot AND pagination_complete
          AND status NOT IN ('failed', 'cancelled') AND date_field = 'registeredDate'
    )
    WHERE json_valid(line)
),
named AS (SELECT DISTINCT batch_id, username FROM listed WHERE username <> ''),
absent AS (
    SELECT p.id, s.batch_id, p.brand, p.player_username, p.created_at,
           row_number() OVER (PARTITION BY p.id ORDER BY s.started_at, s.batch_id) AS place
    FROM final_players p
    JOIN player_snapshots s ON s.brand_key = p.brand AND p.created_at >= s.requested_from AND p.created_at < s.requested_to
    WHERE NOT p.is_source_deleted
      AND s.batch_id IN (SELECT batch_id FROM named)
      AND NOT EXISTS (SELECT 1 FROM named n WHERE n.batch_id = s.batch_id AND n.username = lower(trim(p.player_username)))
)
SELECT id, batch_id, brand, player_username, created_at,
       EXISTS (SELECT 1 FROM batch_rules r WHERE r.brand_key = a.brand AND r.source_entity = 'players'
               AND r.enabled AND r.allow_delete_reconciliation) AS delete_allowed
FROM absent a
WHERE place = 1
