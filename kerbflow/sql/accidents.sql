-- Every accident at its earliest located report of that type.
-- uses: history
SELECT DISTINCT ON (incident_id) incident_id, timestamp, lat, lon
FROM history
WHERE valid AND incident_id IS NOT NULL AND timestamp IS NOT NULL AND type = 'Accident'
ORDER BY incident_id, timestamp, lat, lon
