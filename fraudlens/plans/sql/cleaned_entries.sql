-- Every watchlist file, cleaned but not yet validated.
-- uses: bronze_watchlist
SELECT trim(watchlist_id, ' ') AS watchlist_id,
       trim(entity_id, ' ') AS entity_id,
       trim(watch_type, ' ') AS watch_type,
       CASE WHEN regexp_full_match(stated, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
            THEN try_cast(stated AS TIMESTAMP) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(stated, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN try_cast(stated AS TIMESTAMPTZ)
       END AS effective_from,
       upper(trim(action, ' ')) AS action,
       trim(status, ' ') AS status,
       trim(risk_level, ' ') AS risk_level,
       trim(reason_code, ' ') AS reason_code,
       trim(reason_description, ' ') AS reason_description,
       trim(reported_by, ' ') AS reported_by,
       trim(reported_source, ' ') AS reported_source,
       trim(city, ' ') AS city,
       upper(trim(country, ' ')) AS country,
       source_file_path,
       source_file_modified_time
FROM (SELECT *, trim(effective_from, ' ') AS stated FROM bronze_watchlist)
