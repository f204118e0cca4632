-- uses: scored_records, listed_records
SELECT CASE WHEN fraud_score >= 80 THEN 'HIGH' WHEN fraud_score >= 50 THEN 'MEDIUM'
            WHEN fraud_score >= 1 THEN 'LOW' ELSE 'NONE' END AS score_band,
       coalesce(s.amount >= transaction_limit, false) AS over_limit, card_listed,
       count(*) AS transaction_count, count(DISTINCT s.customer_id) AS customer_count,
       sum(s.amount) AS total_amount
FROM scored_records s JOIN listed_records USING (record_id)
GROUP BY 1, 2, 3
