-- uses: valid_records, watchlist_current
SELECT watchlist_id, entity_id, effective_from, count(*) FILTER (NOT after) AS count_before,
       coalesce(sum(amount) FILTER (NOT after), 0) AS amount_before,
       count(*) FILTER (after) AS count_after, coalesce(sum(amount) FILTER (after), 0) AS amount_after,
       min(transaction_timestamp) FILTER (after) AS first_use_after,
       max(transaction_timestamp) FILTER (after) AS last_use_after
FROM (
    SELECT *, transaction_timestamp >= effective_from AS after
    FROM watchlist_current LEFT JOIN valid_records ON card_number = entity_id
    WHERE watch_type = 'CARD' AND effective_from IS NOT NULL
)
GROUP BY watchlist_id, entity_id, effective_from
