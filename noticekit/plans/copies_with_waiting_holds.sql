-- Loaned copies with active, permitted holds at 2024-01-15 12:00:00 UTC.
WITH o AS (
  SELECT target_copy AS copy_id, count(DISTINCT id) AS open_loans FROM circulation
  WHERE checkin_time IS NULL AND xact_finish IS NULL GROUP BY target_copy
), w AS (
  SELECT m.target_copy AS copy_id, count(DISTINCT h.id) AS waiting_holds
  FROM hold_request h JOIN hold_copy_map m ON m.hold = h.id
  WHERE h.cancel_time IS NULL AND h.fulfillment_time IS NULL AND NOT coalesce(h.frozen, false)
    AND (h.thaw_date IS NULL OR h.thaw_date <= TIMESTAMPTZ '2024-01-15 12:00:00+00')
    AND (h.expire_time IS NULL OR h.expire_time > TIMESTAMPTZ '2024-01-15 12:00:00+00')
    AND m.permit_checks[1] IS TRUE
  GROUP BY m.target_copy
)
SELECT o.copy_id, o.open_loans, w.waiting_holds FROM o JOIN w ON w.copy_id = o.copy_id
