-- uses: valid_customers
-- omits: silver_load_timestamp
SELECT * EXCLUDE (change_id) FROM valid_customers
