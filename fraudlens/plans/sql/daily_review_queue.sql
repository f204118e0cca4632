-- uses: scored_records
WITH worst AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_date, customer_id) AS flagged_count
    FROM scored_records
    WHERE fraud_score > 0
    QUALIFY row_number() OVER (
        PARTITION BY transaction_date, customer_id
        ORDER BY fraud_score DESC, amount DESC NULLS LAST, record_id
    ) = 1
)
SELECT transaction_date AS review_date,
       (row_number() OVER (
           PARTITION BY transaction_date ORDER BY fraud_score DESC, amount DESC NULLS LAST, record_id
       ))::INTEGER AS queue_rank,
       customer_id, record_id, fraud_score, fraud_reason, amount, flagged_count
FROM worst
QUALIFY queue_rank <= 100
