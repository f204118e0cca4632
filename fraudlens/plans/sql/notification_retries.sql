-- uses: letters
SELECT alert_kind, transaction_id, customer_id, recipient,
       CASE WHEN delivery_status = 'unrenderable' THEN 0
            WHEN delivery_status = 'failed' THEN 3
            WHEN ends_with(recipient, '@slow.example') THEN 2
            ELSE 1
       END AS attempts,
       if(delivery_status = 'sent', 'sent', 'dead_letter') AS final_status,
       CASE delivery_status WHEN 'unrenderable' THEN 'unrenderable' WHEN 'failed' THEN 'refused' END
           AS dead_reason
FROM letters
