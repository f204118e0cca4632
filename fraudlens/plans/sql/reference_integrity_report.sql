-- uses: valid_records, valid_customers
SELECT transaction_date, count(*) AS transaction_count,
       count(*) FILTER (cards IS NULL) AS unknown_customer,
       count(*) FILTER (limits = 0) AS no_limit,
       count(*) FILTER (NOT list_contains(cards, card_number)) AS card_not_on_file,
       count(*) FILTER (m.merchant_id IS NULL) AS unknown_merchant
FROM valid_records t
LEFT JOIN (
    SELECT customer_id, count(transaction_limit) AS limits, list_distinct(list(card_number)) AS cards
    FROM valid_customers GROUP BY customer_id
) USING (customer_id)
LEFT JOIN merchants m ON m.merchant_id = t.merchant_id
GROUP BY transaction_date
