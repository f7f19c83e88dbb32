WITH f AS (
  SELECT * FROM (SELECT * FROM responses UNION ALL SELECT * FROM lookup_responses)
  WHERE source_observed_at IS NOT NULL
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY source_url
    ORDER BY source_observed_at DESC, (error_type IS NOT NULL) DESC, error_type DESC, endpoint DESC) AS rn
  FROM f
)
SELECT l.source_url, l.endpoint, l.error_type AS last_error_type, l.source_observed_at AS last_attempt_at,
  (SELECT max(source_observed_at) FROM f s WHERE s.source_url = l.source_url AND s.error_type IS NULL) AS last_success_at
FROM latest l
WHERE l.rn = 1 AND l.error_type IS NOT NULL
