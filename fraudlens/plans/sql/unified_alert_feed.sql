-- uses: all_alerts
SELECT transaction_id, customer_id, transaction_timestamp,
       CASE WHEN count(DISTINCT a.alert_kind) = 2 THEN 'both' ELSE min(a.alert_kind) END AS alert_kind,
       count(*) FILTER (a.alert_kind = 'high_value') AS high_value_rows,
       count(*) FILTER (a.alert_kind = 'fraud_card') AS fraud_card_rows,
       max(amount) AS amount,
       list_sort(list_distinct(list(watchlist_id))) AS watchlist_ids,
       ['HIGH', 'MEDIUM', 'LOW'][min(list_position(['HIGH', 'MEDIUM', 'LOW'], watchlist_risk_level))]
           AS top_risk_level
FROM all_alerts a
GROUP BY transaction_id, customer_id, transaction_timestamp
