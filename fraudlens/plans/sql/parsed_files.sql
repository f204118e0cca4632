-- Every watchlist file; entry is null unless it is one JSON object.
SELECT *,
       CASE WHEN json_valid(file_text) THEN
           CASE WHEN json_type(file_text) = 'OBJECT' THEN file_text::JSON END
       END AS entry,
       ['watchlist_id', 'entity_id', 'watch_type', 'effective_from', 'action', 'status',
        'risk_level', 'reason_code', 'reason_description', 'reported_by', 'reported_source',
        'city', 'country'] AS frozen
FROM watchlist_files
