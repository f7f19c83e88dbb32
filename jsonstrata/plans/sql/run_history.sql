-- Ledger rows newest first: by run start descending, then run id and endpoint.
SELECT s.run_id, s.endpoint, r.run_started_at, s.status, s.fetched_count, s.inserted_count, s.failed_count
FROM ({file:ingestion_summary}) s
LEFT JOIN (
  SELECT run_id, min(run_started_at) AS run_started_at
  FROM (SELECT * FROM responses UNION ALL SELECT * FROM lookup_responses) GROUP BY run_id
) r ON r.run_id = s.run_id
ORDER BY r.run_started_at DESC, s.run_id, s.endpoint
