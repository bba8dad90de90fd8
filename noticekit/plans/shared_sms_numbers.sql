-- Normalised SMS numbers held by two or more live patrons.
WITH n AS (
  SELECT DISTINCT s.usr,
         CASE WHEN length(d) = 11 AND substr(d, 1, 1) = '1' THEN substr(d, 2) ELSE d END AS phone
  FROM (SELECT DISTINCT id, usr, regexp_replace(value, '[^0-9]', '', 'g') AS d FROM usr_setting
        WHERE name = 'opac.default_sms_notify') s
  JOIN usr u ON u.id = s.usr WHERE u.deleted = false
)
SELECT n.phone, count(DISTINCT n.usr) AS patrons,
       list_sort(list_distinct(list(c.barcode) FILTER (WHERE c.barcode IS NOT NULL))) AS barcodes
FROM n JOIN usr u ON u.id = n.usr LEFT JOIN card c ON c.id = u.card
WHERE n.phone IS NOT NULL AND n.phone <> ''
GROUP BY n.phone HAVING count(DISTINCT n.usr) >= 2
