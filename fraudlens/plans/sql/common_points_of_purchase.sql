-- uses: valid_records, silver_watchlist
WITH per_merchant AS (
    SELECT merchant_id, count(DISTINCT card_number) AS card_count,
           count(DISTINCT card_number) FILTER (
               transaction_timestamp < listed_at AND transaction_timestamp >= listed_at - INTERVAL 720 HOURS
           ) AS exposed_cards
    FROM valid_records
    LEFT JOIN (
        SELECT entity_id AS card_number, min(effective_from) AS listed_at FROM silver_watchlist GROUP BY 1
    ) USING (card_number)
    WHERE merchant_id IS NOT NULL AND card_number IS NOT NULL
    GROUP BY merchant_id
)
SELECT *, exposed_cards / card_count AS exposed_share,
       exposed_share / (SELECT sum(exposed_cards) / sum(card_count) FROM per_merchant) AS lift
FROM per_merchant
WHERE exposed_cards > 0
