-- uses: scored_records
-- omits: fraud_probability
SELECT record_id, customer_id, fraud_reasons
FROM scored_records
WHERE transaction_timestamp >= TIMESTAMPTZ '2025-02-15 00:00:00Z'
