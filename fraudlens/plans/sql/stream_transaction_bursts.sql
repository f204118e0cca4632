-- Runs of four or more transactions of a customer, each at most a minute after the one before.
-- uses: record_history
SELECT customer_id, min(transaction_timestamp) AS burst_start, max(transaction_timestamp) AS burst_end,
       count(*) AS transaction_count, count(*) FILTER (amount BETWEEN 5 AND 20) AS small_count,
       count(DISTINCT merchant_id) AS merchant_count, sum(amount) AS total_amount
FROM (
    SELECT *, count(*) FILTER (seconds_since_previous > 60)
                  OVER (PARTITION BY customer_id ORDER BY micros) AS burst
    FROM record_history
)
GROUP BY customer_id, burst
HAVING count(*) >= 4
