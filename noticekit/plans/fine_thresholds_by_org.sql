-- Largest excess-fines threshold set at each unit.
SELECT id AS org_unit, CAST(max(t.threshold) AS DECIMAL(18, 2)) AS threshold
FROM (SELECT id, unnest(fine_thresholds) AS t FROM org_unit)
WHERE t.penalty = 1 AND t.threshold IS NOT NULL GROUP BY id
