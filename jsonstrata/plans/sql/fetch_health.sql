SELECT endpoint, CAST(timezone('UTC', source_observed_at) AS DATE) AS day,
  count(*) AS requests,
  count(*) FILTER (WHERE error_type IS NOT NULL) AS failures,
  count(*) FILTER (WHERE is_retriable) AS retriable_failures,
  count(*) FILTER (WHERE http_status = 429) AS rate_limited,
  CAST(sum(attempt_count - 1) AS BIGINT) AS extra_attempts,
  avg(duration_ms) AS mean_duration_ms
FROM (SELECT * FROM responses UNION ALL SELECT * FROM lookup_responses)
WHERE source_observed_at IS NOT NULL
GROUP BY 1, 2
