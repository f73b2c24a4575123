-- Per vehicle: distinct readings, first and last event time, top speed.
-- Redelivered copies share an id and count once; rows without id or device are left out.
SELECT deviceId,
       COUNT(DISTINCT id)  AS readings,
       MIN(`timestamp`)    AS first_seen,
       MAX(`timestamp`)    AS last_seen,
       MAX(speed)          AS top_speed
FROM vehicle_data
WHERE id IS NOT NULL AND deviceId IS NOT NULL
GROUP BY deviceId
