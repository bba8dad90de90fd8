-- Hold-ready notices at every scheduled hour from 2024-01-09 to 2024-01-15.
WITH opted AS (
  SELECT usr FROM usr_setting GROUP BY usr
  HAVING bool_or(name = 'opac.default_sms_notify')
     AND coalesce(bool_or(name = 'opac.hold_notify' AND value ILIKE '%sms%'), false)
),
instants AS (
  SELECT CAST(d AS DATE) + INTERVAL (h) HOUR AS t
  FROM range(DATE '2024-01-09', DATE '2024-01-16', INTERVAL 1 DAY) AS days(d), range(8, 21) AS hours(h)
),
hold_base AS (
  SELECT h.*, b.title, ac.barcode AS item_barcode, c.barcode AS patron_barcode, o.shortname
  FROM hold_request h
  JOIN asset_copy ac ON ac.id = h.current_copy
  JOIN call_number cn ON cn.id = ac.call_number
  JOIN bib_record b ON b.id = cn.record AND b.title IS NOT NULL
  JOIN usr u ON u.id = h.usr
  JOIN card c ON c.id = u.card
  JOIN org_unit o ON o.id = h.pickup_lib
  WHERE h.capture_time IS NOT NULL AND h.fulfillment_time IS NULL AND h.cancel_time IS NULL
    AND u.deleted = false AND u.id IN (SELECT usr FROM opted)
)
SELECT timezone('UTC', CAST(i.t AS TIMESTAMP)) AS RUN_AT, b.title AS TITLE,
       CAST(timezone('UTC', b.shelf_time) AS DATE) AS HOLD_AVAILABLE_DATE, b.item_barcode AS ITEM_BARCODE,
       b.patron_barcode AS PATRON_BARCODE, b.shortname AS PICKUP_LOCATION,
       CAST(timezone('UTC', b.shelf_expire_time) AS DATE) AS HOLD_PICKUP_DATE
FROM hold_base b JOIN instants i
  ON b.shelf_time <= timezone('UTC', CAST(i.t AS TIMESTAMP)) AND b.shelf_expire_time > timezone('UTC', CAST(i.t AS TIMESTAMP))
