-- Fetches and failures per endpoint and UTC hour of observation.
SELECT endpoint, to_timestamp(floor(epoch(source_observed_at) / 3600) * 3600) AS window_start,
  count(*) AS fetches, count(*) FILTER (WHERE error_type IS NOT NULL) AS failures
FROM (SELECT * FROM responses UNION ALL SELECT * FROM lookup_responses)
WHERE source_observed_at IS NOT NULL
GROUP BY 1, 2
