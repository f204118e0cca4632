-- uses: fraud_trends_by_category
WITH counts AS (SELECT * FROM fraud_trends_by_category WHERE merchant_category IS NOT NULL),
calendar AS (
    SELECT merchant_category,
           unnest((SELECT generate_series(min(alert_date), max(alert_date), INTERVAL 1 DAY)
                   FROM counts))::DATE AS alert_date
    FROM (SELECT DISTINCT merchant_category FROM counts)
), weekly AS (
    SELECT merchant_category, alert_date, coalesce(fraud_alert_count, 0) AS alert_count,
           CASE WHEN count(*) OVER w = 7 THEN avg(coalesce(fraud_alert_count, 0)) OVER w END AS baseline
    FROM calendar LEFT JOIN counts USING (merchant_category, alert_date)
    WINDOW w AS (
        PARTITION BY merchant_category ORDER BY alert_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, coalesce(alert_count >= 5 AND alert_count > 2 * baseline, false) AS is_spike FROM weekly
