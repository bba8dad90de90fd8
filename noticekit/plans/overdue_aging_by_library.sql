-- Open overdue loans per library and days-overdue bucket at 2024-01-15 12:00:00 UTC.
WITH l AS (
  SELECT DISTINCT id, circ_lib, due_date, balance_owed FROM circulation
  WHERE checkin_time IS NULL AND xact_finish IS NULL AND due_date < TIMESTAMPTZ '2024-01-15 12:00:00+00'
), d AS (
  SELECT *, floor((epoch_us(TIMESTAMPTZ '2024-01-15 12:00:00+00') - epoch_us(due_date)) / 86400000000.0) AS days FROM l
)
SELECT circ_lib,
       CASE WHEN days < 7 THEN '0-6' WHEN days < 30 THEN '7-29' WHEN days < 90 THEN '30-89'
            WHEN days < 180 THEN '90-179' ELSE '180+' END AS bucket,
       count(*) AS loans,
       CAST(coalesce(sum(CASE WHEN balance_owed > 0 THEN balance_owed END), 0) AS DECIMAL(18, 2)) AS balance
FROM d GROUP BY ALL
