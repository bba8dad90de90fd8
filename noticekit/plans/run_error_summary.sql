-- Failed runs by feed and error headline.
SELECT feed, regexp_replace(split_part(error, chr(10), 1), '^\s+|\s+$', '', 'g') AS headline,
       count(*) AS runs, min(started) AS first_seen, max(started) AS last_seen
FROM extract_run WHERE error IS NOT NULL GROUP BY ALL
