-- Ten records with most active title holds at 2024-01-15 12:00:00 UTC.
WITH c AS (
  SELECT target AS record, count(DISTINCT id) AS active_holds FROM hold_request
  WHERE hold_type = 'T' AND cancel_time IS NULL AND fulfillment_time IS NULL
    AND (expire_time IS NULL OR expire_time > TIMESTAMPTZ '2024-01-15 12:00:00+00')
  GROUP BY target
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY active_holds DESC, record) AS INTEGER) AS rank FROM c
)
SELECT r.rank, r.record, r.active_holds, b.title FROM r LEFT JOIN bib_record b ON b.id = r.record WHERE r.rank <= 10
