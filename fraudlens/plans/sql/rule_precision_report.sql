-- uses: scored_records
SELECT rule_name, count(*) FILTER (fired) AS hit_count,
       count(*) FILTER (fired AND is_fraud) AS fraud_hits,
       count(*) FILTER (fired AND is_fraud AND len(fraud_reasons) = 1) AS sole_fraud_hits,
       fraud_hits / nullif(hit_count, 0) AS precision_rate,
       fraud_hits / nullif(count(*) FILTER (is_fraud), 0) AS recall_rate,
       precision_rate / nullif(avg(is_fraud::INTEGER), 0) AS lift
FROM scoring_rules LEFT JOIN rule_outcomes USING (rule_name) LEFT JOIN scored_records USING (record_id)
GROUP BY rule_name
