-- Patrons with open renewal-blocking penalties at 2024-01-15 12:00:00 UTC.
SELECT usr, count(DISTINCT id) AS active_penalties
FROM standing_penalty
WHERE standing_penalty IN (2, 3, 5, 35)
  AND (stop_date IS NULL OR stop_date > TIMESTAMPTZ '2024-01-15 12:00:00+00')
GROUP BY usr
