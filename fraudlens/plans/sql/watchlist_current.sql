-- uses: silver_watchlist
SELECT *
FROM silver_watchlist
QUALIFY row_number() OVER (
    PARTITION BY watchlist_id ORDER BY source_file_modified_time DESC, source_file_path DESC
) = 1
