WITH rows AS (
    SELECT brand, lower(trim(player_username)) AS player_username, CAST(creation_date AS DATE) AS day,
           1 AS bet, bet_amount, payout_amount, NULL AS kind, NULL AS amount
    FROM final_game_tx
    WHERE NOT is_source_deleted
    UNION ALL
    SELECT brand, lower(trim(player_username)), CAST(transaction_date AS DATE), 0, NULL, NULL,
           CASE WHEN lower(trim(status)) = 'approved' THEN lower(trim(transaction_type)) END, amount
    FROM final_wallet_tx
    WHERE NOT is_source_deleted
)
SELECT brand, player_username, day, sum(bet) AS bets,
       coalesce(sum(bet_amount), 0) AS bet_amount,
       coalesce(sum(payout_amount), 0) AS payout_amount,
       coalesce(sum(amount) FILTER (kind = 'deposit'), 0) AS deposit_amount,
       coalesce(sum(amount) FILTER (kind = 'withdrawal'), 0) AS withdrawal_amount
FROM rows
WHERE player_username <> '' AND day IS NOT NULL
GROUP BY brand, player_username, day
