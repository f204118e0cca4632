-- uses: sheet_records, published_numbers
SELECT * EXCLUDE (number)
FROM sheet_records
WHERE number > (SELECT max(number) FROM published_numbers)
   OR NOT EXISTS (SELECT 1 FROM published_numbers)
