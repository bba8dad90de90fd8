-- Distinct hold arrivals per pickup library and UTC hour.
SELECT pickup_lib, timezone('UTC', date_trunc('hour', timezone('UTC', shelf_time))) AS window_start,
       timezone('UTC', date_trunc('hour', timezone('UTC', shelf_time)) + INTERVAL 1 HOUR) AS window_end,
       count(DISTINCT id) AS arrivals
FROM hold_request WHERE shelf_time IS NOT NULL GROUP BY ALL
