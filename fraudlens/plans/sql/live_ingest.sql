-- uses: bronze_transactions
-- omits: ingestion_timestamp
SELECT * FROM bronze_transactions
