-- The usable rows of the log, with whether any entry names their card.
-- uses: valid_records, silver_watchlist
SELECT *, EXISTS (SELECT 1 FROM silver_watchlist WHERE entity_id = card_number) AS card_listed
FROM valid_records
