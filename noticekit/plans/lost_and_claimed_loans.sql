-- Open loans stopped as lost, long overdue or claimed.
SELECT DISTINCT id AS circ_id, usr, circ_lib, stop_fines, due_date, balance_owed
FROM circulation
WHERE checkin_time IS NULL
  AND stop_fines IN ('LOST', 'LONGOVERDUE', 'CLAIMSRETURNED', 'CLAIMSNEVERCHECKEDOUT')
