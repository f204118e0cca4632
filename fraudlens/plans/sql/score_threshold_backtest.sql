-- uses: scored_records
SELECT threshold::INTEGER AS threshold,
       count(*) FILTER (fraud_score >= threshold AND is_fraud) AS true_positives,
       count(*) FILTER (fraud_score >= threshold AND NOT is_fraud) AS false_positives,
       count(*) FILTER (fraud_score < threshold AND is_fraud) AS false_negatives,
       count(*) FILTER (fraud_score < threshold AND NOT is_fraud) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate,
       coalesce(sum(amount) FILTER (fraud_score >= threshold AND is_fraud), 0) AS caught_amount
FROM range(0, 101, 5) thresholds(threshold) LEFT JOIN scored_records ON true
GROUP BY thresholds.threshold
