-- uses: device_links, listed_records
WITH RECURSIVE reach(customer_id, member) AS (
    SELECT DISTINCT customer_id, customer_id FROM device_links
    UNION
    SELECT l.other_id, r.member FROM reach r JOIN device_links l USING (customer_id)
), members AS (
    SELECT customer_id, min(member) AS ring_id, count(*) AS ring_size FROM reach GROUP BY customer_id
), devices AS (
    SELECT ring_id, count(*) AS shared_devices
    FROM (
        SELECT ring_id
        FROM members JOIN valid_records USING (customer_id)
        WHERE device_id IS NOT NULL
        GROUP BY ring_id, device_id
        HAVING count(DISTINCT customer_id) > 1
    )
    GROUP BY ring_id
)
SELECT customer_id, ring_id, ring_size, shared_devices,
       count(*) FILTER (customer_id IN (SELECT customer_id FROM listed_records WHERE card_listed))
           OVER (PARTITION BY ring_id) AS listed_members
FROM members JOIN devices USING (ring_id)
