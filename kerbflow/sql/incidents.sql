-- Every incident at its earliest located report.
-- uses: history
SELECT DISTINCT ON (incident_id) incident_id, timestamp, lat, lon, type
FROM history
WHERE valid AND incident_id IS NOT NULL AND timestamp IS NOT NULL
    AND type IN ('Accident', 'Fire', 'Medical', 'Policy')
ORDER BY incident_id, timestamp, lat, lon, type
