-- The rules in order, with their standard weights.
SELECT *
FROM (VALUES (1, 'HIGH_VALUE_TRANSACTION', 40), (2, 'IMPOSSIBLE_TRAVEL', 50), (3, 'NEW_DEVICE', 20),
             (4, 'HIGH_RISK_MERCHANT', 25), (5, 'BLACKLISTED_MERCHANT', 60),
             (6, 'INTERNATIONAL_TRANSACTION', 25), (7, 'VELOCITY_FRAUD', 45), (8, 'CARD_TESTING', 30))
    rules(rule_number, rule_name, weight)
