-- Sliding ten-minute windows in which a merchant saw tiny charges on three or more cards.
-- uses: valid_records
SELECT merchant_id, to_timestamp(slot * 300) AS window_start, to_timestamp(slot * 300 + 600) AS window_end,
       count(DISTINCT card_number) AS card_count, count(*) AS transaction_count,
       count(*) FILTER (status IN ('DECLINED', 'failed')) AS declined_count
FROM (
    SELECT *, unnest([micros // 300000000 - 1, micros // 300000000]) AS slot
    FROM valid_records
    WHERE merchant_id IS NOT NULL AND card_number IS NOT NULL AND amount BETWEEN 5 AND 20
)
GROUP BY merchant_id, slot
HAVING card_count >= 3
