-- uses: valid_records, watchlist_history
SELECT record_id, watchlist_id, version_number, customer_id, card_number, transaction_timestamp, amount,
       action AS watchlist_action, risk_level AS watchlist_risk_level,
       coalesce(action = 'BLOCK' AND t.status IN ('APPROVED', 'completed'), false)
           AS approved_despite_block
FROM valid_records t JOIN watchlist_history w ON entity_id = card_number
WHERE w.status = 'ACTIVE' AND transaction_timestamp >= known_from
  AND transaction_timestamp >= effective_from AND coalesce(transaction_timestamp < known_to, true)
