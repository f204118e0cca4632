-- uses: valid_records
SELECT record_id, customer_id,
       coalesce(city = 'London' AND previous_city = 'Delhi'
                AND abs(micros - history[-1]) <= 1200000000, false) AS impossible_travel,
       coalesce(len(list_filter(history, lambda t: t >= clock - 30000000)) >= 5, false) AS velocity,
       coalesce(amount BETWEEN 5 AND 20
                AND len(list_filter(history, lambda t: t >= clock - 60000000)) >= 3, false) AS card_testing
FROM (
    SELECT *, epoch_us(received_at) AS clock, lag(city) OVER w AS previous_city,
           list(micros) OVER (w ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS history
    FROM valid_records
    WINDOW w AS (PARTITION BY customer_id ORDER BY received_at, record_id)
)
