{raw_history}
SELECT source_url, payload_sha256, endpoint,
  CAST(row_number() OVER w AS INTEGER) AS version_number,
  source_observed_at AS valid_from,
  lead(source_observed_at) OVER w AS valid_to,
  lead(payload_sha256) OVER w IS NULL AS is_current
FROM history
WINDOW w AS (PARTITION BY source_url ORDER BY source_observed_at, ingested_at, payload_sha256)
