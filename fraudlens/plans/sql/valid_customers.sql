-- uses: cleaned_customers
SELECT * FROM cleaned_customers WHERE customer_id IS NOT NULL AND age > 0
