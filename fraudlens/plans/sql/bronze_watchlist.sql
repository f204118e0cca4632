-- uses: parsed_files
-- omits: _rescued_data, ingestion_timestamp
SELECT entry->>'$.watchlist_id' AS watchlist_id,
       entry->>'$.entity_id' AS entity_id,
       entry->>'$.watch_type' AS watch_type,
       entry->>'$.effective_from' AS effective_from,
       entry->>'$.action' AS action,
       entry->>'$.status' AS status,
       entry->>'$.risk_level' AS risk_level,
       entry->>'$.reason_code' AS reason_code,
       entry->>'$.reason_description' AS reason_description,
       entry->>'$.reported_by' AS reported_by,
       entry->>'$.reported_source' AS reported_source,
       entry->>'$.city' AS city,
       entry->>'$.country' AS country,
       coalesce(list_sort(list_filter(json_keys(entry), lambda name: NOT list_contains(frozen, name))),
                []) AS rescued_keys,
       file_path AS source_file_path,
       modified_at AS source_file_modified_time
FROM parsed_files
