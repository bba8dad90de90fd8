-- Share of live patrons opted in to SMS per unit including descendants.
WITH RECURSIVE walk(ancestor, descendant, depth, path) AS (
  SELECT id, id, 0, [id] FROM org_unit
  UNION ALL
  SELECT p.parent_ou, w.descendant, w.depth + 1, list_append(w.path, p.parent_ou)
  FROM walk w JOIN org_unit p ON p.id = w.ancestor JOIN org_unit q ON q.id = p.parent_ou
  WHERE NOT list_contains(w.path, p.parent_ou)
),
opted AS (
  SELECT usr FROM usr_setting GROUP BY usr
  HAVING bool_or(name = 'opac.default_sms_notify')
     AND coalesce(bool_or(name = 'opac.hold_notify' AND value ILIKE '%sms%'), false)
),
live AS (SELECT id, home_ou, id IN (SELECT usr FROM opted) AS is_opted FROM usr WHERE deleted = false),
counts AS (
  SELECT w.ancestor AS org_unit, count(l.id) AS live_patrons, count(l.id) FILTER (WHERE l.is_opted) AS opted_patrons
  FROM walk w JOIN live l ON l.home_ou = w.descendant GROUP BY w.ancestor
)
SELECT o.id AS org_unit, coalesce(c.live_patrons, 0) AS live_patrons, coalesce(c.opted_patrons, 0) AS opted_patrons,
       CASE WHEN coalesce(c.live_patrons, 0) > 0 THEN c.opted_patrons / c.live_patrons END AS opt_in_rate
FROM org_unit o LEFT JOIN counts c ON c.org_unit = o.id
