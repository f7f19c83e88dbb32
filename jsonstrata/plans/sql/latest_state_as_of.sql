{raw_history}
SELECT source_url, endpoint, payload_sha256, source_observed_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY source_url
    ORDER BY source_observed_at DESC, ingested_at DESC, payload_sha256 DESC) AS rn
  FROM history
  WHERE source_observed_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
)
WHERE rn = 1
