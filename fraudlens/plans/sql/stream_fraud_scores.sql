-- uses: fraud_scores
SELECT * FROM fraud_scores
