-- uses: valid_records
-- omits: cluster_id
SELECT customer_id, ln(count(*)) AS log_count, ln(avg(amount)) AS log_mean_amount,
       count(*) FILTER (is_international) / count(*) AS international_share,
       count(*) FILTER (transaction_type = 'ONLINE') / count(*) AS online_share
FROM valid_records
WHERE amount > 0
GROUP BY customer_id
