-- omits: message_value
SELECT record_id, transaction_id AS message_key,
       printf('%.2f', amount)::DOUBLE AS published_amount,
       strftime(transaction_timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS published_timestamp
FROM card_transactions
