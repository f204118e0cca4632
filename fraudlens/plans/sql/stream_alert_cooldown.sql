-- Walks through each customer's alerts one at a time.
-- uses: listed_records
WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT record_id, customer_id, transaction_timestamp, micros,
           row_number() OVER (PARTITION BY customer_id ORDER BY transaction_timestamp, transaction_id, record_id)
               AS nth
    FROM listed_records WHERE card_listed
), walk(customer_id, nth, notified_at, notified_record_id, held_count) AS (
    SELECT customer_id, nth, micros, record_id, 0::BIGINT FROM alerts WHERE nth = 1
    UNION ALL
    SELECT a.customer_id, a.nth,
           if(micros - notified_at >= 3600000000, micros, notified_at),
           if(micros - notified_at >= 3600000000, record_id, notified_record_id),
           if(micros - notified_at >= 3600000000, 0, held_count + 1)
    FROM walk w JOIN alerts a ON a.customer_id = w.customer_id AND a.nth = w.nth + 1
)
SELECT record_id, customer_id, transaction_timestamp, held_count = 0 AS notified, notified_record_id,
       held_count
FROM alerts JOIN walk USING (customer_id, nth)
