-- uses: valid_records
-- omits: anomaly_score
SELECT record_id, customer_id FROM valid_records
