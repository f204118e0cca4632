-- uses: record_history
SELECT record_id, customer_id, previous_city, previous_timestamp,
       seconds_since_previous / 60 AS minutes_since_previous, prior_30s, prior_60s,
       prior_30s >= 5 AS five_in_30s, prior_60s >= 3 AS three_in_60s
FROM record_history
