-- uses: valid_records
SELECT record_id, lag(record_id) OVER w AS previous_record_id, customer_id,
       lag(upper(trim(country, ' '))) OVER w AS from_country, upper(trim(country, ' ')) AS to_country,
       transaction_timestamp, (micros - lag(micros) OVER w) / 1e6 AS seconds_apart
FROM valid_records
WHERE country IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_timestamp, transaction_id, record_id)
QUALIFY from_country <> to_country AND seconds_apart <= 1200
