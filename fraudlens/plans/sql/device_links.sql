-- Every ordered pair of customers who share a device.
-- uses: valid_records
SELECT DISTINCT a.customer_id, b.customer_id AS other_id
FROM (SELECT DISTINCT customer_id, device_id FROM valid_records) a
JOIN (SELECT DISTINCT customer_id, device_id FROM valid_records) b USING (device_id)
WHERE a.customer_id <> b.customer_id
