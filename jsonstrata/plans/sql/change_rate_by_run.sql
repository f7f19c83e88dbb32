WITH f AS (SELECT * FROM responses UNION ALL SELECT * FROM lookup_responses),
ok AS (SELECT run_id, endpoint, source_url, run_started_at, source_observed_at, payload_json FROM f WHERE error_type IS NULL),
classified AS (
  SELECT o.run_id, o.endpoint,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM ok p WHERE p.source_url = o.source_url AND p.run_started_at < o.run_started_at) THEN 'new'
      WHEN o.payload_json IS NOT DISTINCT FROM (
        SELECT p.payload_json FROM ok p WHERE p.source_url = o.source_url AND p.run_started_at < o.run_started_at
        ORDER BY p.source_observed_at DESC NULLS LAST, sha256(p.payload_json) DESC LIMIT 1) THEN 'unchanged'
      ELSE 'changed'
    END AS kind
  FROM ok o
  UNION ALL
  SELECT run_id, endpoint, 'failed' FROM f WHERE error_type IS NOT NULL
)
SELECT run_id, endpoint,
  count(*) FILTER (WHERE kind = 'new') AS new_count,
  count(*) FILTER (WHERE kind = 'changed') AS changed_count,
  count(*) FILTER (WHERE kind = 'unchanged') AS unchanged_count,
  count(*) FILTER (WHERE kind = 'failed') AS failed_count
FROM classified GROUP BY run_id, endpoint
