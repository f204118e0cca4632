-- uses: valid_records
SELECT record_id, customer_id, amount, (count(*) OVER w)::INTEGER AS history_count,
       avg(amount) OVER w AS history_mean, stddev_samp(amount) OVER w AS history_stddev,
       (amount - history_mean) / history_stddev AS z_score
FROM valid_records
WHERE amount > 0
WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_timestamp, transaction_id, record_id
             ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
QUALIFY history_count >= 10 AND min(amount) OVER w < max(amount) OVER w AND z_score > 3
