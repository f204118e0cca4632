-- uses: listed_records
WITH RECURSIVE uses AS (
    SELECT 'c' || customer_id AS customer, 'd' || device_id AS device, bool_or(card_listed) AS listed
    FROM listed_records WHERE device_id IS NOT NULL GROUP BY 1, 2
), edges AS (
    SELECT *, count(*) OVER (PARTITION BY sender) AS degree
    FROM (SELECT customer AS sender, device AS node FROM uses UNION ALL SELECT device, customer FROM uses)
), nodes AS (
    SELECT *, if(is_source, 1 / count(*) FILTER (is_source) OVER (), 0) AS base
    FROM (SELECT DISTINCT node, node IN (SELECT customer FROM uses WHERE listed) AS is_source FROM edges)
), risk(step, node, value) AS (
    SELECT 0, node, base FROM nodes
    UNION ALL
    SELECT step + 1, e.node, 0.15 * base + 0.85 * sum(value / degree)
    FROM risk r JOIN edges e ON e.sender = r.node JOIN nodes n ON n.node = e.node
    WHERE step < 20
    GROUP BY step, e.node, base
)
SELECT node[2:] AS customer_id, is_source, value AS propagated_risk
FROM risk JOIN nodes USING (node)
WHERE step = 20 AND node LIKE 'c%'
