-- Hold-copy links of missing, filled or cancelled holds.
SELECT m.id AS map_id, m.hold, m.target_copy,
       CASE WHEN h.id IS NULL THEN 'missing' WHEN h.fulfillment_time IS NOT NULL THEN 'filled' ELSE 'cancelled' END AS reason
FROM (SELECT DISTINCT id, hold, target_copy FROM hold_copy_map) m
LEFT JOIN hold_request h ON h.id = m.hold
WHERE h.id IS NULL OR h.fulfillment_time IS NOT NULL OR h.cancel_time IS NOT NULL
