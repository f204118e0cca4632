-- uses: device_links, listed_records
WITH RECURSIVE reach(customer_id, hops, nearest_source) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id FROM listed_records WHERE card_listed
    UNION ALL
    SELECT l.other_id, min(r.hops) + 1, min(r.nearest_source)
    FROM reach r JOIN device_links l USING (customer_id)
    WHERE l.other_id NOT IN (SELECT customer_id FROM recurring.reach)
    GROUP BY l.other_id
)
SELECT * FROM reach
