-- uses: cleaned_entries
-- omits: ingestion_timestamp, processing_timestamp
SELECT * FROM cleaned_entries WHERE watchlist_id IS NOT NULL AND entity_id IS NOT NULL
