-- One row per logged transaction and rule, with whether it fired.
-- uses: record_history, customers_current, scoring_rules
SELECT t.*, transaction_limit, rule_number, rule_name, weight,
       coalesce(CASE rule_name
           WHEN 'HIGH_VALUE_TRANSACTION' THEN amount > 100000
           WHEN 'IMPOSSIBLE_TRAVEL'
               THEN previous_city = 'Delhi' AND t.city = 'London' AND seconds_since_previous <= 1200
           WHEN 'NEW_DEVICE'
               THEN c.customer_id IS NOT NULL AND device_id IS DISTINCT FROM trusted_device_id
           WHEN 'HIGH_RISK_MERCHANT' THEN merchant_risk = 'HIGH'
           WHEN 'BLACKLISTED_MERCHANT' THEN is_blacklisted
           WHEN 'INTERNATIONAL_TRANSACTION' THEN is_international
           WHEN 'VELOCITY_FRAUD' THEN prior_30s >= 5
           WHEN 'CARD_TESTING' THEN amount BETWEEN 5 AND 20 AND prior_60s >= 3
       END, false) AS fired
FROM (SELECT *, unnest(range(1, 9)) AS number FROM record_history) t
JOIN scoring_rules ON rule_number = number
LEFT JOIN customers_current c ON c.customer_id = t.customer_id
LEFT JOIN merchants m ON m.merchant_id = t.merchant_id
