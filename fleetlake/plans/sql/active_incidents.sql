-- Incidents whose current report is Active, by type and severity.
-- Current report: latest event time, then a 'Resolved' report first, then the smallest id.
-- The table holds each record id once.
WITH current AS (
  SELECT incidentId,
         MIN_BY(named_struct('incidentType', incidentType, 'severity', severity, 'status', incidentStatus),
                named_struct('t', -unix_micros(`timestamp`),
                             'r', CASE WHEN incidentStatus = 'Resolved' THEN 0 ELSE 1 END,
                             'id', id)) AS c
  FROM emergency_data
  WHERE incidentId IS NOT NULL AND `timestamp` IS NOT NULL AND incidentType IS DISTINCT FROM 'None'
  GROUP BY incidentId
)
SELECT c.incidentType AS incidentType, c.severity AS severity, COUNT(*) AS active_incidents
FROM current
WHERE c.status = 'Active'
GROUP BY c.incidentType, c.severity
