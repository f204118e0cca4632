-- uses: valid_messages, customers_current
SELECT transaction_id, transaction_timestamp,
       md5(transaction_id || (transaction_timestamp AT TIME ZONE 'UTC')::VARCHAR) AS alert_id,
       customer_id, amount, transaction_limit, amount - transaction_limit AS amount_over_limit,
       msg_partition, msg_offset
FROM (
    SELECT * FROM valid_messages
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, transaction_timestamp
        ORDER BY msg_timestamp, msg_partition, msg_offset
    ) = 1
) JOIN customers_current USING (customer_id)
WHERE amount >= transaction_limit
