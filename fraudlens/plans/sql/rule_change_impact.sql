-- uses: rule_outcomes
WITH scores AS (
    SELECT record_id, customer_id, least(100, sum(weight * fired::INTEGER))::INTEGER AS old_score,
           least(100, sum(CASE rule_name
               WHEN 'HIGH_VALUE_TRANSACTION' THEN if(amount > 50000, weight, 0)
               WHEN 'IMPOSSIBLE_TRAVEL' THEN if(
                   fired OR (previous_city = 'London' AND city = 'Delhi' AND seconds_since_previous <= 1200),
                   weight, 0)
               WHEN 'NEW_DEVICE' THEN if(fired, 30, 0)
               WHEN 'VELOCITY_FRAUD' THEN if(prior_120s >= 3, weight, 0)
               ELSE if(fired, weight, 0)
           END))::INTEGER AS new_score
    FROM rule_outcomes
    GROUP BY record_id, customer_id
)
SELECT old_score, new_score, count(*) AS transaction_count, count(DISTINCT customer_id) AS customer_count
FROM scores
GROUP BY old_score, new_score
