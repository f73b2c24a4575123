-- Vehicle speed per weather condition over ticks where a vehicle record and a
-- weather record share device and event time.  The tables hold each record id once.
SELECT w.weatherCondition  AS weatherCondition,
       COUNT(*)            AS readings,
       AVG(v.speed)        AS avg_speed,
       MAX(v.speed)        AS max_speed
FROM vehicle_data v JOIN weather_data w
  ON v.deviceId = w.deviceId AND v.`timestamp` = w.`timestamp`
WHERE w.weatherCondition IS NOT NULL
GROUP BY w.weatherCondition
