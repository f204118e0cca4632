-- The window is everything up to the row, less what is more than a day older.
-- uses: valid_records, customers_current
WITH windows AS (
    SELECT *, count(*) OVER upto - count(*) OVER expired AS window_count,
           sum(exact) OVER upto - coalesce(sum(exact) OVER expired, 0) AS total
    FROM (SELECT *, amount::DECIMAL(34, 4) AS exact FROM valid_records WHERE amount > 0)
    WINDOW upto AS (PARTITION BY customer_id ORDER BY transaction_timestamp, transaction_id, record_id),
           expired AS (PARTITION BY customer_id ORDER BY micros
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 86400000001 PRECEDING)
)
SELECT record_id, customer_id, transaction_timestamp, exact::DOUBLE AS amount, window_count,
       total::DOUBLE AS window_amount, transaction_limit
FROM windows JOIN customers_current USING (customer_id)
WHERE exact < transaction_limit AND total >= transaction_limit AND total - exact < transaction_limit
