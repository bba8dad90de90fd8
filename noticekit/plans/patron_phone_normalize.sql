-- Digits-only SMS numbers, dropping the leading 1 of an 11-digit result.
SELECT id AS setting_id, usr,
       CASE WHEN length(d) = 11 AND substr(d, 1, 1) = '1' THEN substr(d, 2) ELSE d END AS phone
FROM (SELECT DISTINCT id, usr, regexp_replace(value, '[^0-9]', '', 'g') AS d
      FROM usr_setting WHERE name = 'opac.default_sms_notify')
