-- SMS subscriber list for the default scope (units sharing the short names of units 2
-- and 100, with all descendants), restated independently for DuckDB.
WITH RECURSIVE walk(ancestor, descendant, path) AS (
  SELECT id, id, [id] FROM org_unit
  UNION ALL
  SELECT p.parent_ou, w.descendant, list_append(w.path, p.parent_ou)
  FROM walk w
  JOIN org_unit p ON p.id = w.ancestor
  JOIN org_unit q ON q.id = p.parent_ou
  WHERE NOT list_contains(w.path, p.parent_ou)
),
scope AS (
  SELECT DISTINCT descendant AS id FROM walk
  WHERE ancestor IN (SELECT id FROM org_unit
                     WHERE lower(shortname) IN (SELECT lower(shortname) FROM org_unit WHERE id IN (2, 100)))
),
opted AS (
  SELECT usr FROM usr_setting GROUP BY usr
  HAVING bool_or(name = 'opac.default_sms_notify')
     AND coalesce(bool_or(name = 'opac.hold_notify' AND value ILIKE '%sms%'), false)
),
numbers AS (
  SELECT DISTINCT id, usr, regexp_replace(value, '[^0-9]', '', 'g') AS digits
  FROM usr_setting WHERE name = 'opac.default_sms_notify'
)
SELECT
  CASE WHEN length(n.digits) = 11 AND substr(n.digits, 1, 1) = '1' THEN substr(n.digits, 2) ELSE n.digits END
    AS PATRON_PHONE_NUMBER,
  c.barcode AS PATRON_BARCODE,
  substr(u.locale, 1, 2) AS PATRON_LANGUAGE
FROM numbers n
JOIN usr u ON u.id = n.usr
JOIN card c ON c.id = u.card
WHERE u.deleted = false
  AND u.id IN (SELECT usr FROM opted)
  AND u.home_ou IN (SELECT id FROM scope)
