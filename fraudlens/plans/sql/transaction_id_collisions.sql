-- uses: valid_records
SELECT transaction_id, count(*) AS row_count,
       count(DISTINCT (customer_id, micros)) AS event_count,
       count(DISTINCT (customer_id, card_number, merchant_id, merchant_name, merchant_category, amount,
                       currency, transaction_type, payment_channel, device_id, city, country, micros,
                       is_international, status)) AS content_count,
       CASE WHEN event_count > 1 THEN 'collision' WHEN content_count > 1 THEN 'amended'
            ELSE 'resent' END AS repeat_kind,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM valid_records
GROUP BY transaction_id
HAVING count(*) > 1
