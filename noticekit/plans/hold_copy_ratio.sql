-- Active title holds per non-deleted copy of each held record.
WITH h AS (
  SELECT target AS record, count(DISTINCT id) AS active_holds FROM hold_request
  WHERE hold_type = 'T' AND cancel_time IS NULL AND fulfillment_time IS NULL
    AND (expire_time IS NULL OR expire_time > TIMESTAMPTZ '2024-01-15 12:00:00+00')
  GROUP BY target
), c AS (
  SELECT cn.record, count(DISTINCT ac.id) AS copies
  FROM asset_copy ac JOIN call_number cn ON cn.id = ac.call_number WHERE ac.deleted = false GROUP BY cn.record
)
SELECT h.record, h.active_holds, coalesce(c.copies, 0) AS copies,
       CASE WHEN coalesce(c.copies, 0) > 0 THEN h.active_holds / c.copies END AS ratio
FROM h LEFT JOIN c ON c.record = h.record
