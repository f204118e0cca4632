-- uses: valid_customers
SELECT *
FROM valid_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY bronze_update_timestamp DESC NULLS LAST, change_id DESC
) = 1
