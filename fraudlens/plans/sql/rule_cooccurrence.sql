-- uses: scored_records
SELECT rule_a, rule_b, count_a, count_b, count_both,
       count_both / nullif(count_a + count_b - count_both, 0) AS jaccard,
       count_both * total / nullif(count_a * count_b, 0) AS lift
FROM (
    SELECT a.rule_name AS rule_a, b.rule_name AS rule_b, count(record_id) AS total,
           count(*) FILTER (list_contains(fraud_reasons, a.rule_name)) AS count_a,
           count(*) FILTER (list_contains(fraud_reasons, b.rule_name)) AS count_b,
           count(*) FILTER (list_has_all(fraud_reasons, [a.rule_name, b.rule_name])) AS count_both
    FROM scoring_rules a JOIN scoring_rules b ON a.rule_number < b.rule_number
    LEFT JOIN scored_records ON true
    GROUP BY 1, 2
)
