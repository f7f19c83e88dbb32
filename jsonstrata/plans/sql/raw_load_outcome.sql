-- Per run: whether its load ends as failed, and what it stored.
{raw_history}
, loads AS (
  SELECT f.run_id, f.endpoint, count(f.error_type) AS failed, coalesce(bool_or(NOT v.passed), false) AS rejected
  FROM fetches f LEFT JOIN verdicts v ON v.run_id = f.run_id AND v.endpoint = f.endpoint
  GROUP BY f.run_id, f.endpoint
)
SELECT run_id, bool_or(failed > 0 OR rejected) AS raised,
  coalesce(list(endpoint ORDER BY endpoint) FILTER (WHERE failed > 0 OR rejected), []) AS failed_endpoints,
  (SELECT count(*) FROM history h WHERE h.run_id = b.run_id) AS stored_count,
  sum(failed)::BIGINT AS failed_fetch_count, count(*) FILTER (WHERE rejected) AS rejected_count
FROM loads b GROUP BY run_id
