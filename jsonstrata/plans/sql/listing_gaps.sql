WITH outcomes AS (
  SELECT run_id, endpoint, source_url FROM responses UNION SELECT run_id, endpoint, source_url FROM lookup_responses
), listed AS (
  SELECT run_id, endpoint, url AS source_url, allowed FROM ({file:discovered_urls})
)
SELECT run_id, endpoint, source_url, CASE WHEN allowed THEN 'not_fetched' ELSE 'not_allowed' END AS gap
FROM listed ANTI JOIN outcomes USING (run_id, endpoint, source_url)
UNION ALL
SELECT run_id, endpoint, source_url, 'not_listed'
FROM (SELECT * FROM outcomes SEMI JOIN list_pages USING (run_id, endpoint)) ANTI JOIN listed USING (run_id, endpoint, source_url)
