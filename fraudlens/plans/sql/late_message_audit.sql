-- uses: valid_messages
SELECT *, (epoch_us(newest_seen) - epoch_us(transaction_timestamp)) / 1e6 AS seconds_behind
FROM (
    SELECT msg_partition, msg_offset, transaction_id, customer_id, transaction_timestamp,
           max(transaction_timestamp) OVER (
               PARTITION BY msg_partition ORDER BY msg_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_seen
    FROM valid_messages
)
WHERE seconds_behind > 600
