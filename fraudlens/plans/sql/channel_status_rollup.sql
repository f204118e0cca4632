-- uses: valid_records
SELECT (3 - bit_count(grouping(transaction_date, payment_channel, status)))::INTEGER AS detail_level,
       transaction_date, payment_channel, status, count(*) AS transaction_count,
       sum(amount) AS total_volume, count(DISTINCT customer_id) AS unique_customers
FROM valid_records
GROUP BY ROLLUP (transaction_date, payment_channel, status)
HAVING count(*) > 0
