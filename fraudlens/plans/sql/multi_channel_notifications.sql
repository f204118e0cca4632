-- uses: all_alerts, customers_current
-- omits: message
SELECT *, CASE WHEN address IS NULL OR (channel = 'email' AND NOT contains(address, '@'))
               THEN 'failed' ELSE 'sent' END AS delivery_status
FROM (
    SELECT alert_kind, transaction_id, customer_id, unnest(['email', 'push', 'chat']) AS channel,
           unnest([customer_email, trusted_device_id, 'fraud-desk']) AS address
    FROM all_alerts LEFT JOIN customers_current USING (customer_id)
)
