{raw_history}
SELECT endpoint, count(*) AS versions, count(DISTINCT source_url) AS resources
FROM history
GROUP BY endpoint
