-- uses: valid_messages, silver_watchlist
WITH lags AS (
    SELECT amount,
           epoch_us(max(transaction_timestamp) OVER (PARTITION BY msg_partition ORDER BY msg_offset))
               - epoch_us(transaction_timestamp) AS lag,
           card_number IN (SELECT entity_id FROM silver_watchlist) AS listed
    FROM valid_messages
)
SELECT allowance_minutes, count(lag) AS late_messages, count(*) FILTER (listed) AS late_on_listed_cards,
       coalesce(sum(amount) FILTER (listed), 0) AS amount_at_stake
FROM unnest([1, 10, 60, 360, 1440, 10080]) choices(allowance_minutes)
LEFT JOIN lags ON lag > allowance_minutes::BIGINT * 60000000
GROUP BY allowance_minutes
