-- Distinct loans and renewals per lending library and UTC day.
SELECT circ_lib, CAST(timezone('UTC', xact_start) AS DATE) AS day, count(*) AS checkouts,
       count(parent_circ) AS renewals
FROM (SELECT DISTINCT id, circ_lib, xact_start, parent_circ FROM circulation) GROUP BY ALL
