-- uses: rule_outcomes
-- omits: coefficient
SELECT rule_name AS term, r.weight AS rule_weight, count(*) FILTER (fired) AS hit_count
FROM scoring_rules r LEFT JOIN rule_outcomes USING (rule_name)
GROUP BY 1, 2
UNION ALL SELECT 'INTERCEPT', NULL, NULL
