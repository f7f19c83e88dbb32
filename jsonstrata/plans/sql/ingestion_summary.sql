-- The ingestion ledger: per run and endpoint, listing counts, fetched, inserted and failed rows, status.
{raw_history}
, per_batch AS (
  SELECT run_id, endpoint,
    count(*) FILTER (WHERE error_type IS NULL) AS fetched_count,
    count(*) FILTER (WHERE error_type IS NOT NULL) AS failed_count
  FROM fetches GROUP BY run_id, endpoint
), inserted AS (
  SELECT run_id, endpoint, count(*) AS inserted_count FROM history GROUP BY run_id, endpoint
), listing AS (
  SELECT * FROM ({file:discover_urls})
)
SELECT b.run_id, b.endpoint,
  CASE WHEN v.passed = false THEN 'FAILED' WHEN b.failed_count > 0 THEN 'PARTIAL' ELSE 'SUCCESS' END AS status,
  CASE WHEN l.page_count IS NULL THEN 0 ELSE l.list_count END AS list_count,
  coalesce(l.page_count, 0) AS page_count,
  coalesce(l.discovered_count, 0) AS discovered_count,
  b.fetched_count,
  coalesce(i.inserted_count, 0) AS inserted_count,
  b.failed_count,
  CASE WHEN v.passed = false THEN
    CASE WHEN v.null_count > 0 THEN 'technical column is NULL'
         WHEN v.status_count > 0 THEN 'HTTP status is not 200'
         WHEN v.metric_count > 0 THEN 'response metrics out of range'
         WHEN v.json_count > 0 THEN 'payload is not valid JSON'
         ELSE 'repeated (source_url, payload_sha256) in batch' END
  END AS error_message
FROM per_batch b
LEFT JOIN verdicts v ON v.run_id = b.run_id AND v.endpoint = b.endpoint
LEFT JOIN inserted i ON i.run_id = b.run_id AND i.endpoint = b.endpoint
LEFT JOIN listing l ON l.run_id = b.run_id AND l.endpoint = b.endpoint
