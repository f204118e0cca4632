-- uses: scored_records
SELECT record_id, fraud_score, fraud_reason, rule_name AS dominant_reason, weight AS dominant_weight,
       len(fraud_reasons)::INTEGER AS rules_fired
FROM (SELECT *, unnest(fraud_reasons) AS rule_name FROM scored_records) JOIN scoring_rules USING (rule_name)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY weight DESC, rule_number) = 1
