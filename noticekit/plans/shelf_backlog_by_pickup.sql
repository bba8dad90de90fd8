-- Holds on each pickup shelf at 2024-01-15 12:00:00 UTC.
SELECT pickup_lib, count(DISTINCT id) AS on_shelf, min(shelf_time) AS oldest_shelf_time,
       count(DISTINCT CASE WHEN shelf_expire_time <= TIMESTAMPTZ '2024-01-16 12:00:00+00' THEN id END) AS expiring_within_day
FROM hold_request
WHERE capture_time IS NOT NULL AND fulfillment_time IS NULL AND cancel_time IS NULL
  AND shelf_time <= TIMESTAMPTZ '2024-01-15 12:00:00+00' AND shelf_expire_time > TIMESTAMPTZ '2024-01-15 12:00:00+00'
GROUP BY pickup_lib
