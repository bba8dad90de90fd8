-- First loan of each renewal chain, depth and chain size.
WITH RECURSIVE loans AS (SELECT DISTINCT id, parent_circ FROM circulation),
links AS (SELECT l.id, p.id AS parent FROM loans l LEFT JOIN loans p ON p.id = l.parent_circ),
walk(circ_id, cur, depth, path, done) AS (
  SELECT id, id, 0, [id], false FROM loans
  UNION ALL
  SELECT w.circ_id,
         CASE WHEN k.parent IS NULL OR list_contains(w.path, k.parent) THEN w.cur ELSE k.parent END,
         CASE WHEN k.parent IS NULL OR list_contains(w.path, k.parent) THEN w.depth ELSE w.depth + 1 END,
         list_append(w.path, k.parent),
         k.parent IS NULL OR list_contains(w.path, k.parent)
  FROM walk w JOIN links k ON k.id = w.cur WHERE NOT w.done
),
roots AS (SELECT circ_id, cur AS root_circ, depth FROM walk WHERE done)
SELECT circ_id, root_circ, CAST(depth AS INTEGER) AS depth, count(*) OVER (PARTITION BY root_circ) AS chain_length FROM roots
