-- uses: traced_high_value_alerts, traced_card_alerts
WITH alerts AS (
    SELECT customer_id, false AS listed, msg_timestamp AS known_at FROM traced_high_value_alerts
    UNION ALL
    SELECT customer_id, true, greatest(msg_timestamp, source_file_modified_time) FROM traced_card_alerts
), counts AS (
    SELECT customer_id, count(*) FILTER (listed) AS cards, count(*) FILTER (NOT listed) AS limits,
           count(*) FILTER (listed AND early) AS old_cards,
           count(*) FILTER (NOT listed AND early) AS old_limits
    FROM (SELECT *, known_at < TIMESTAMPTZ '2025-02-15 00:00:00Z' AS early FROM alerts)
    GROUP BY customer_id
)
SELECT customer_id,
       CASE WHEN score >= 80 OR old_cards > 0 THEN 'HIGH'
            WHEN score >= 50 OR old_limits > 2 THEN 'MEDIUM' ELSE 'LOW' END AS old_tier,
       CASE WHEN score >= 80 OR cards > 0 THEN 'HIGH'
            WHEN score >= 50 OR limits > 2 THEN 'MEDIUM' ELSE 'LOW' END AS new_tier,
       cards - old_cards AS new_fraud_alerts, limits - old_limits AS new_high_value_alerts
FROM counts
JOIN (SELECT customer_id, max(risk_score) AS score FROM valid_customers GROUP BY 1) USING (customer_id)
WHERE old_tier <> new_tier
