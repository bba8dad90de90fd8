-- Report decision of every run under the errors-only hold policy.
SELECT id,
       CASE WHEN dry_run IS TRUE THEN false
            WHEN error IS NOT NULL THEN true
            WHEN feed IN ('courtesy_notice', 'notice_prefs') THEN true
            ELSE false END AS alert
FROM extract_run
