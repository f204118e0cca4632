-- uses: silver_watchlist, valid_messages
SELECT *, (epoch_us(newest_seen) - epoch_us(effective_from)) / 1e6 AS seconds_behind,
       (SELECT count(*) FROM valid_messages WHERE card_number = entity_id) AS transactions_at_stake
FROM (
    SELECT source_file_path, watchlist_id, entity_id, effective_from,
           max(effective_from) OVER (
               ORDER BY epoch_us(source_file_modified_time)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_seen
    FROM silver_watchlist
)
WHERE seconds_behind > 600
