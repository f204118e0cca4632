-- uses: valid_records, watchlist_current
SELECT record_id, watchlist_id, watch_type, entity_id, risk_level, customer_id, transaction_timestamp,
       amount
FROM (
    SELECT *, unnest(['CARD', 'DEVICE', 'CUSTOMER']) AS watch_type,
           unnest([card_number, device_id, customer_id]) AS entity_id
    FROM valid_records
) JOIN watchlist_current USING (watch_type, entity_id)
