-- uses: valid_messages, silver_watchlist, valid_customers
SELECT *, bronze_rows - silver_rows AS dropped_rows
FROM (
    SELECT 'transactions' AS dataset, (SELECT count(*) FROM transaction_messages) AS bronze_rows,
           (SELECT count(*) FROM valid_messages) AS silver_rows
    UNION ALL
    SELECT 'fraud_watchlist', (SELECT count(*) FROM watchlist_files),
           (SELECT count(*) FROM silver_watchlist)
    UNION ALL
    SELECT 'customers', (SELECT count(*) FROM customer_versions),
           (SELECT count(*) FROM valid_customers)
)
