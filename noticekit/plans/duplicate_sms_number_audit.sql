-- Patrons with two or more SMS-number rows and their distinct normalised numbers.
WITH r AS (
  SELECT DISTINCT id, usr, regexp_replace(value, '[^0-9]', '', 'g') AS d
  FROM usr_setting WHERE name = 'opac.default_sms_notify'
)
SELECT usr, count(id) AS setting_rows,
       count(DISTINCT CASE WHEN length(d) = 11 AND substr(d, 1, 1) = '1' THEN substr(d, 2) ELSE d END) AS distinct_numbers
FROM r GROUP BY usr HAVING count(id) >= 2
