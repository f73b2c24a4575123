-- Daily (UTC) weather statistics per condition.  The table holds each record id once.
SELECT to_date(`timestamp`)  AS day,
       weatherCondition,
       COUNT(*)              AS readings,
       AVG(temperature)      AS avg_temperature,
       MIN(temperature)      AS min_temperature,
       MAX(temperature)      AS max_temperature,
       SUM(precipitation)    AS total_precipitation
FROM weather_data
WHERE `timestamp` IS NOT NULL AND weatherCondition IS NOT NULL
GROUP BY to_date(`timestamp`), weatherCondition
