-- Subscriber counts per home library and language, whole consortium.
WITH RECURSIVE walk(ancestor, descendant, depth, path) AS (
  SELECT id, id, 0, [id] FROM org_unit
  UNION ALL
  SELECT p.parent_ou, w.descendant, w.depth + 1, list_append(w.path, p.parent_ou)
  FROM walk w JOIN org_unit p ON p.id = w.ancestor JOIN org_unit q ON q.id = p.parent_ou
  WHERE NOT list_contains(w.path, p.parent_ou)
),
scope AS (SELECT DISTINCT descendant AS id FROM walk WHERE ancestor = 1),
opted AS (
  SELECT usr FROM usr_setting GROUP BY usr
  HAVING bool_or(name = 'opac.default_sms_notify')
     AND coalesce(bool_or(name = 'opac.hold_notify' AND value ILIKE '%sms%'), false)
),
prefs_rows AS (
  SELECT n.id AS setting_id, u.id AS usr, u.home_ou,
         CASE WHEN length(n.d) = 11 AND substr(n.d, 1, 1) = '1' THEN substr(n.d, 2) ELSE n.d END AS PATRON_PHONE_NUMBER,
         c.barcode AS PATRON_BARCODE, substr(u.locale, 1, 2) AS PATRON_LANGUAGE
  FROM (SELECT DISTINCT id, usr, regexp_replace(value, '[^0-9]', '', 'g') AS d
        FROM usr_setting WHERE name = 'opac.default_sms_notify') n
  JOIN usr u ON u.id = n.usr JOIN card c ON c.id = u.card
  WHERE u.deleted = false AND u.id IN (SELECT usr FROM opted) AND u.home_ou IN (SELECT id FROM scope)
)
SELECT home_ou, PATRON_LANGUAGE AS language, count(*) AS subscribers FROM prefs_rows GROUP BY ALL
