-- uses: scored_records, listed_records
SELECT m.merchant_id, m.merchant_name, m.merchant_category, merchant_risk, is_blacklisted,
       count(s.record_id) AS transaction_count, count(DISTINCT s.customer_id) AS unique_customers,
       count(*) FILTER (fraud_score >= 80) AS high_score_count,
       count(*) FILTER (card_listed) AS listed_card_count, sum(s.amount) AS total_amount,
       avg(fraud_score) AS avg_fraud_score
FROM merchants m
LEFT JOIN scored_records s ON s.merchant_id = m.merchant_id
LEFT JOIN listed_records l ON l.record_id = s.record_id
GROUP BY 1, 2, 3, 4, 5
