-- Runs per feed and UTC day.
SELECT feed, CAST(timezone('UTC', started) AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE error IS NOT NULL OR ended IS NULL) AS failed,
       count(*) FILTER (WHERE dry_run IS TRUE AND error IS NULL AND ended IS NOT NULL) AS dry_runs,
       CAST(coalesce(sum(row_count) FILTER (WHERE error IS NULL AND ended IS NOT NULL AND dry_run IS FALSE), 0) AS BIGINT)
         AS rows_sent
FROM (SELECT DISTINCT * FROM extract_run) GROUP BY ALL
