-- uses: bronze_watchlist
SELECT try_cast(regexp_extract(watchlist_id, '^ *[Ww][Ll](\d+) *$', 1) AS HUGEINT) AS number
FROM bronze_watchlist
WHERE number IS NOT NULL
