SELECT endpoint, source_url, error_type, substr(error_message, 1, 1000) AS error_message, http_status,
  coalesce(attempt_count, 1) AS attempt_count, coalesce(duration_ms, 0) AS duration_ms, is_retriable,
  source_observed_at AS attempted_at, run_id
FROM (SELECT * FROM responses UNION ALL SELECT * FROM lookup_responses)
WHERE error_type IS NOT NULL
