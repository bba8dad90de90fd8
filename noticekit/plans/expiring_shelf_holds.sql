-- Hold-ready notices whose shelf time ends within two days of 2024-01-15 12:00:00 UTC.
WITH opted AS (
  SELECT usr FROM usr_setting GROUP BY usr
  HAVING bool_or(name = 'opac.default_sms_notify')
     AND coalesce(bool_or(name = 'opac.hold_notify' AND value ILIKE '%sms%'), false)
),
hold_rows AS (
  SELECT h.id AS hold_id, h.usr, h.pickup_lib, h.shelf_time, h.shelf_expire_time,
         b.title AS TITLE, CAST(timezone('UTC', h.shelf_time) AS DATE) AS HOLD_AVAILABLE_DATE,
         ac.barcode AS ITEM_BARCODE, c.barcode AS PATRON_BARCODE, o.shortname AS PICKUP_LOCATION,
         CAST(timezone('UTC', h.shelf_expire_time) AS DATE) AS HOLD_PICKUP_DATE
  FROM hold_request h
  JOIN asset_copy ac ON ac.id = h.current_copy
  JOIN call_number cn ON cn.id = ac.call_number
  JOIN bib_record b ON b.id = cn.record AND b.title IS NOT NULL
  JOIN usr u ON u.id = h.usr
  JOIN card c ON c.id = u.card
  JOIN org_unit o ON o.id = h.pickup_lib
  WHERE h.capture_time IS NOT NULL AND h.fulfillment_time IS NULL AND h.cancel_time IS NULL
    AND h.shelf_time <= TIMESTAMPTZ '2024-01-15 12:00:00+00' AND h.shelf_expire_time > TIMESTAMPTZ '2024-01-15 12:00:00+00'
    AND u.deleted = false AND u.id IN (SELECT usr FROM opted)
)
SELECT TITLE, HOLD_AVAILABLE_DATE, ITEM_BARCODE, PATRON_BARCODE, PICKUP_LOCATION, HOLD_PICKUP_DATE FROM hold_rows
WHERE shelf_expire_time <= TIMESTAMPTZ '2024-01-17 12:00:00+00'
