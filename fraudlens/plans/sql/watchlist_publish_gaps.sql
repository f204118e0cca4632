-- uses: sheet_records, published_numbers
SELECT line_id, watchlist_id, entity_id,
       CASE WHEN number IS NULL THEN 'no_number' ELSE 'skipped' END AS problem
FROM sheet_records
WHERE number IS NULL
   OR (number <= (SELECT max(number) FROM published_numbers)
       AND number NOT IN (SELECT number FROM published_numbers))
