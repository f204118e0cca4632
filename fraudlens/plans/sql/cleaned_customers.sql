-- Every replicated row, cleaned but not yet validated.
SELECT trim(customer_id, ' ') AS customer_id, trim(card_number, ' ') AS card_number,
       trim(card_type, ' ') AS card_type, trim(first_name, ' ') AS first_name,
       trim(last_name, ' ') AS last_name, trim(email, ' ') AS email, age,
       trim(gender, ' ') AS gender, trim(city, ' ') AS city, upper(trim(country, ' ')) AS country,
       trim(state, ' ') AS state,
       CASE WHEN regexp_full_match(account_open_date, ' *\d{4}-\d\d-\d\d *')
            THEN try_cast(account_open_date AS DATE) END AS account_open_date,
       annual_income, transaction_limit, risk_score,
       trim(customer_segment, ' ') AS customer_segment, preferred_spending_min,
       preferred_spending_max, trim(preferred_city, ' ') AS preferred_city,
       trim(preferred_country, ' ') AS preferred_country,
       trim(trusted_device_id, ' ') AS trusted_device_id,
       update_timestamp AS bronze_update_timestamp, change_id
FROM customer_versions
