-- Direct renewals of each loan.
SELECT l.id AS circ_id, CAST(coalesce(c.n, 0) AS INTEGER) AS times_renewed
FROM (SELECT DISTINCT id FROM circulation) l
LEFT JOIN (SELECT parent_circ, count(DISTINCT id) AS n FROM circulation
           WHERE parent_circ IS NOT NULL GROUP BY parent_circ) c ON c.parent_circ = l.id
