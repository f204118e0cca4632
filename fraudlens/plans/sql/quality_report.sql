-- uses: parsed_messages, cleaned_entries, cleaned_customers
WITH tallies(dataset, rule_name, rule_action, passed_rows, all_rows) AS (
    SELECT 'transactions',
           unnest(['valid_transaction_id', 'valid_customer_id', 'valid_timestamp', 'valid_amount',
                   'valid_currency']),
           unnest(['drop', 'drop', 'drop', 'warn', 'warn']),
           unnest([count(transaction_id), count(customer_id), count(transaction_timestamp),
                   count(*) FILTER (amount > 0), count(currency)]),
           count(*)
    FROM parsed_messages
    UNION ALL
    SELECT 'fraud_watchlist',
           unnest(['valid_watchlist_id', 'valid_entity_id', 'valid_effective_from']),
           unnest(['drop', 'drop', 'warn']),
           unnest([count(watchlist_id), count(entity_id), count(effective_from)]),
           count(*)
    FROM cleaned_entries
    UNION ALL
    SELECT 'customers',
           unnest(['valid_customer_id', 'valid_age', 'valid_email', 'valid_card_number']),
           unnest(['drop', 'drop', 'warn', 'warn']),
           unnest([count(customer_id), count(*) FILTER (age > 0), count(email), count(card_number)]),
           count(*)
    FROM cleaned_customers
)
SELECT dataset, rule_name, rule_action, passed_rows, all_rows - passed_rows AS failed_rows
FROM tallies
