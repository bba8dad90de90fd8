-- Report recipients of alerted runs under the default policy.
WITH alerted AS (
  SELECT id, error FROM extract_run
  WHERE dry_run IS NOT TRUE AND (error IS NOT NULL OR feed IN ('courtesy_notice', 'notice_prefs'))
),
lists AS (
  SELECT id, CASE WHEN error IS NOT NULL THEN ['ops@example.org', 'oncall@example.org']
                  ELSE ['ops@example.org', 'circ@example.org'] END AS names FROM alerted
)
SELECT id, CAST(i AS INTEGER) AS position, names[i] AS recipient FROM lists, range(1, 3) AS r(i)
