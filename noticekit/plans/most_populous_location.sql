-- Location with most non-deleted copies per call number, ties to the lowest location.
SELECT call_number, location, copies FROM (
  SELECT call_number, location, count(*) AS copies,
         row_number() OVER (PARTITION BY call_number ORDER BY count(*) DESC, location) AS rn
  FROM asset_copy WHERE deleted = false GROUP BY call_number, location)
WHERE rn = 1
