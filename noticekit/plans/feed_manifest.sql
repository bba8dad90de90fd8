-- File name and destination of every run with the default prefix.
SELECT id,
       CASE WHEN tok IS NOT NULL THEN 'consortium_' || tok || '_' ||
            CASE WHEN feed = 'hold_notice' THEN strftime(timezone('UTC', started), '%Y-%m-%d_%H%M')
                 ELSE strftime(timezone('UTC', started), '%Y-%m-%d') END
            || '.txt' END AS file_name,
       CASE WHEN dry_run IS TRUE THEN NULL
            ELSE CASE feed WHEN 'hold_notice' THEN '/Holds' WHEN 'courtesy_notice' THEN '/Renew'
                           WHEN 'notice_prefs' THEN '/text_patrons' END END AS destination
FROM (SELECT *, CASE feed WHEN 'hold_notice' THEN 'hold' WHEN 'courtesy_notice' THEN 'courtesy'
                          WHEN 'notice_prefs' THEN 'notice_prefs' END AS tok FROM extract_run)
