-- uses: scored_records
SELECT o.transaction_date, rule_name, count(*) FILTER (fired) AS hit_count,
       count(*) FILTER (fired AND len(fraud_reasons) = 1) AS sole_hit_count,
       count(DISTINCT o.customer_id) FILTER (fired) AS hit_customers,
       coalesce(sum(o.amount) FILTER (fired), 0) AS hit_amount, hit_count / count(*) AS hit_rate
FROM rule_outcomes o JOIN scored_records USING (record_id)
GROUP BY 1, 2
