-- One letter per alert, as a sender that needs an @ in the address leaves it.
-- uses: all_alerts
SELECT alert_kind, alert_id, transaction_id, customer_id, watchlist_id, customer_email AS recipient,
       coalesce(nullif(customer_full_name, ''), 'Valued Customer') AS greeting_name,
       CASE WHEN percent_over_limit IS NOT NULL THEN
           chr(128680)
           || CASE alert_kind WHEN 'high_value' THEN ' High-Value Transaction' ELSE ' Fraud Card' END
           || ' Alert - ' || coalesce(currency || ' ', '') || format('{:,.2f}', amount)
       END AS subject,
       CASE WHEN percent_over_limit IS NULL THEN 'unrenderable'
            WHEN contains(customer_email, '@') THEN 'sent'
            ELSE 'failed'
       END AS delivery_status
FROM all_alerts
