-- Overdue notices replayed for each day from 2024-01-08 to 2024-01-15 (default scope).
WITH RECURSIVE walk(ancestor, descendant, depth, path) AS (
  SELECT id, id, 0, [id] FROM org_unit
  UNION ALL
  SELECT p.parent_ou, w.descendant, w.depth + 1, list_append(w.path, p.parent_ou)
  FROM walk w JOIN org_unit p ON p.id = w.ancestor JOIN org_unit q ON q.id = p.parent_ou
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
runs AS (SELECT CAST(d AS DATE) AS run_date FROM range(DATE '2024-01-08', DATE '2024-01-16', INTERVAL 1 DAY) AS days(d)),
loans AS (
  SELECT DISTINCT id, usr, circ_lib, target_copy, due_date, renewal_remaining
  FROM circulation
  WHERE checkin_time IS NULL AND xact_finish IS NULL
    AND stop_fines IS NOT NULL AND stop_fines NOT IN ('LOST', 'CLAIMSRETURNED')
),
children AS (
  SELECT parent_circ, count(DISTINCT id) AS n FROM circulation WHERE parent_circ IS NOT NULL GROUP BY parent_circ
)
SELECT r.run_date AS RUN_DATE, c.barcode AS PATRON_BARCODE, ac.barcode AS ITEM_BARCODE, b.title AS TITLE,
       CAST(timezone('UTC', l.due_date) AS DATE) AS OVERDUE_DATE, CAST(coalesce(ch.n, 0) AS INTEGER) AS TIMES_RENEWED,
       l.renewal_remaining AS MAX_RENEWAL
FROM loans l
JOIN runs r ON l.due_date > timezone('UTC', CAST(r.run_date AS TIMESTAMP)) - INTERVAL 180 DAY
           AND l.due_date < timezone('UTC', CAST(r.run_date AS TIMESTAMP))
JOIN usr u ON u.id = l.usr
JOIN card c ON c.id = u.card
JOIN asset_copy ac ON ac.id = l.target_copy
JOIN call_number cn ON cn.id = ac.call_number
JOIN bib_record b ON b.id = cn.record AND b.title IS NOT NULL
LEFT JOIN children ch ON ch.parent_circ = l.id
WHERE u.deleted = false AND u.id IN (SELECT usr FROM opted) AND l.circ_lib IN (SELECT id FROM scope)
