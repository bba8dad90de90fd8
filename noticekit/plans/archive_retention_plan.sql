-- Archived feed files to keep: three newest hold files, newest of each other feed.
WITH files AS (
  SELECT DISTINCT CASE WHEN tok IS NOT NULL THEN 'consortium_' || tok || '_' ||
            CASE WHEN feed = 'hold_notice' THEN strftime(timezone('UTC', started), '%Y-%m-%d_%H%M')
                 ELSE strftime(timezone('UTC', started), '%Y-%m-%d') END || '.txt' END AS file_name, tok AS feed
  FROM (SELECT *, CASE feed WHEN 'hold_notice' THEN 'hold' WHEN 'courtesy_notice' THEN 'courtesy' WHEN 'notice_prefs' THEN 'notice_prefs' END AS tok FROM extract_run WHERE error IS NULL) WHERE tok IS NOT NULL
)
SELECT file_name, feed,
       row_number() OVER (PARTITION BY feed ORDER BY file_name COLLATE "C" DESC) <= CASE WHEN feed = 'hold' THEN 3 ELSE 1 END AS keep
FROM files
