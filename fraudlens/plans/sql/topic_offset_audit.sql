-- The offsets and gaps of each partition.
SELECT topic, msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(*) FILTER (gap > 0) AS gap_count,
       last_offset - first_offset + 1 - message_count AS missing_offsets,
       coalesce(max(gap), 0) AS largest_gap, min(msg_timestamp) AS first_arrival,
       max(msg_timestamp) AS last_arrival
FROM (
    SELECT *, lead(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset)
              - msg_offset - 1 AS gap
    FROM transaction_messages
)
GROUP BY topic, msg_partition
