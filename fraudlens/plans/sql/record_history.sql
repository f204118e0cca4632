-- Each logged transaction with its predecessor and how many came shortly before it.
-- uses: valid_records
SELECT *, lag(city) OVER w AS previous_city, lag(transaction_timestamp) OVER w AS previous_timestamp,
       (micros - lag(micros) OVER w) / 1e6 AS seconds_since_previous,
       row_number() OVER w - 1
           - count(*) OVER (t RANGE BETWEEN UNBOUNDED PRECEDING AND 30000001 PRECEDING) AS prior_30s,
       row_number() OVER w - 1
           - count(*) OVER (t RANGE BETWEEN UNBOUNDED PRECEDING AND 60000001 PRECEDING) AS prior_60s,
       row_number() OVER w - 1
           - count(*) OVER (t RANGE BETWEEN UNBOUNDED PRECEDING AND 120000001 PRECEDING) AS prior_120s
FROM valid_records
WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_timestamp, transaction_id, record_id),
       t AS (PARTITION BY customer_id ORDER BY micros)
