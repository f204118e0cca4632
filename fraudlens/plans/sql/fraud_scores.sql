-- uses: scored_records
SELECT record_id, transaction_id, customer_id, transaction_timestamp, fraud_score, fraud_reason,
       fraud_reasons
FROM scored_records
