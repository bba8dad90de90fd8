-- Per-run summary with elapsed time as HH:MM:SS.
SELECT id, feed, started, ended,
       CASE WHEN ended IS NOT NULL THEN
         printf('%02d:%02d:%02d', s // 3600, (s % 3600) // 60, s % 60) END AS elapsed,
       row_count,
       CASE WHEN error IS NOT NULL OR ended IS NULL THEN 'failed' WHEN dry_run IS TRUE THEN 'dry run' ELSE 'ok' END AS outcome
FROM (SELECT *, CAST(floor((epoch_us(ended) - epoch_us(started)) / 1000000.0) AS BIGINT) AS s FROM extract_run)
