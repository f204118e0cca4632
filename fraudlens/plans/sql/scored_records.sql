-- Each logged transaction with its score, its reasons and its confirmed outcome.
-- uses: rule_outcomes
SELECT record_id, transaction_id, customer_id, card_number, merchant_id, amount, transaction_timestamp,
       transaction_date, transaction_limit,
       least(100, coalesce(sum(weight) FILTER (fired), 0))::INTEGER AS fraud_score,
       coalesce(arg_min(rule_name, rule_number) FILTER (fired), 'NORMAL') AS fraud_reason,
       coalesce(list(rule_name ORDER BY rule_number) FILTER (fired), []) AS fraud_reasons,
       record_id IN (SELECT record_id FROM fraud_labels WHERE is_fraud) AS is_fraud
FROM rule_outcomes
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
