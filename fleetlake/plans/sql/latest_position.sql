-- Each vehicle's most recent located record by event time (ties: smallest id, NULL id last).
SELECT deviceId,
       p.ts                  AS latest_time,
       p.location.latitude   AS latitude,
       p.location.longitude  AS longitude
FROM (
  SELECT deviceId,
         MIN_BY(named_struct('ts', `timestamp`, 'location', location),
                named_struct('t', -unix_micros(`timestamp`), 'nullid', id IS NULL, 'id', id)) AS p
  FROM vehicle_data
  WHERE deviceId IS NOT NULL AND `timestamp` IS NOT NULL AND location IS NOT NULL
  GROUP BY deviceId
)
