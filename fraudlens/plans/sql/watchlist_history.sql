-- uses: silver_watchlist
WITH states AS (
    SELECT *, [entity_id, watch_type, epoch_us(effective_from)::VARCHAR, action, status, risk_level,
               reason_code, reason_description, reported_by, reported_source, city, country] AS state
    FROM silver_watchlist
), changes AS (
    SELECT *
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY watchlist_id ORDER BY source_file_modified_time, source_file_path
    )
)
SELECT watchlist_id, (row_number() OVER w)::INTEGER AS version_number,
       source_file_modified_time AS known_from, lead(source_file_modified_time) OVER w AS known_to,
       lead(source_file_path) OVER w IS NULL AS is_current, entity_id, watch_type, effective_from,
       action, status, risk_level, reason_code
FROM changes
WINDOW w AS (PARTITION BY watchlist_id ORDER BY source_file_modified_time, source_file_path)
