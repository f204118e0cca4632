-- The usable rows of the authorisation log.
SELECT *, (transaction_timestamp AT TIME ZONE 'UTC')::DATE AS transaction_date,
       epoch_us(transaction_timestamp) AS micros
FROM card_transactions
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
