-- uses: valid_messages
SELECT dataset, (instant AT TIME ZONE 'UTC')::DATE AS data_date, count(*) AS rows_before,
       count(*) FILTER (instant >= TIMESTAMPTZ '2025-01-30 12:00:00Z') AS rows_kept,
       rows_before - rows_kept AS rows_removed
FROM (
    SELECT 'bronze' AS dataset, msg_timestamp AS instant FROM transaction_messages
    UNION ALL
    SELECT 'silver', transaction_timestamp FROM valid_messages
)
GROUP BY 1, 2
