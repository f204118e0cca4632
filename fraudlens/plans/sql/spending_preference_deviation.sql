-- uses: valid_records, customers_current
SELECT customer_id, count(record_id) AS transaction_count,
       count(*) FILTER (amount < preferred_spending_min) AS below_range,
       count(*) FILTER (amount > preferred_spending_max) AS above_range,
       count(*) FILTER (upper(trim(t.city, ' ')) <> upper(preferred_city)) AS other_city,
       count(*) FILTER (upper(trim(t.country, ' ')) <> upper(preferred_country)) AS other_country,
       count(*) FILTER (device_id <> trusted_device_id) AS other_device
FROM customers_current LEFT JOIN valid_records t USING (customer_id)
GROUP BY customer_id
