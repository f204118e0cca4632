-- uses: valid_records, customers_current
SELECT customer_id, device_id, record_id, transaction_timestamp,
       (row_number() OVER (PARTITION BY customer_id ORDER BY received_at, record_id))::INTEGER
           AS device_number,
       coalesce(device_id = trusted_device_id, false) AS is_trusted
FROM (
    SELECT * FROM valid_records WHERE device_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, device_id ORDER BY received_at, record_id) = 1
) LEFT JOIN customers_current USING (customer_id)
