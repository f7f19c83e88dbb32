{raw_history}
, per_version AS (
  SELECT endpoint, source_url, payload_sha256, count(*) AS n,
    count(*) FILTER (WHERE endpoint IS NULL OR source_url IS NULL OR http_status IS NULL OR payload_json IS NULL
      OR payload_sha256 IS NULL OR source_observed_at IS NULL OR response_bytes IS NULL OR duration_ms IS NULL
      OR attempt_count IS NULL OR ingested_at IS NULL OR run_id IS NULL) AS nulls
  FROM history GROUP BY endpoint, source_url, payload_sha256
)
SELECT endpoint, CAST(sum(n) AS BIGINT) AS row_count, CAST(sum(nulls) AS BIGINT) AS technical_null_count,
  CAST(sum(n - 1) AS BIGINT) AS surplus_count, (sum(nulls) = 0 AND sum(n - 1) = 0) AS passed
FROM per_version GROUP BY endpoint
