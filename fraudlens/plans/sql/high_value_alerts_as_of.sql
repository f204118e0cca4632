-- uses: valid_records, customers_history
SELECT record_id, customer_id, transaction_timestamp, amount, change_id, transaction_limit,
       amount - transaction_limit AS amount_over_limit,
       amount / nullif(transaction_limit, 0) * 100 AS percent_over_limit
FROM valid_records JOIN customers_history USING (customer_id)
WHERE valid_from IS NULL OR valid_from <= transaction_timestamp
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY version_number DESC) = 1
    AND amount >= transaction_limit
