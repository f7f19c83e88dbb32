-- Raw history: first sighting of every (source_url, payload_sha256) in an accepted batch.
-- DuckDB's json_valid accepts NaN and Infinity, so those tokens are rejected separately.
WITH fetches AS (
  SELECT * FROM responses
  UNION ALL
  SELECT * FROM lookup_responses
), success AS (
  SELECT
    run_id, run_started_at, endpoint, source_url, http_status, payload_json, source_observed_at,
    etag, last_modified,
    CASE WHEN response_bytes IS NULL AND duration_ms IS NULL AND attempt_count IS NULL
         THEN CAST(octet_length(encode(payload_json)) AS BIGINT) ELSE response_bytes END AS response_bytes,
    CASE WHEN response_bytes IS NULL AND duration_ms IS NULL AND attempt_count IS NULL
         THEN CAST(0 AS BIGINT) ELSE duration_ms END AS duration_ms,
    CASE WHEN response_bytes IS NULL AND duration_ms IS NULL AND attempt_count IS NULL
         THEN 1 ELSE attempt_count END AS attempt_count,
    sha256(payload_json) AS payload_sha256
  FROM fetches
  WHERE error_type IS NULL
), flagged AS (
  SELECT *,
    (source_url IS NULL OR http_status IS NULL OR payload_json IS NULL OR source_observed_at IS NULL) AS null_broken,
    coalesce(http_status <> 200, false) AS status_broken,
    coalesce(response_bytes <= 0 OR duration_ms < 0 OR attempt_count < 1, false) AS metric_broken,
    coalesce(payload_json IS NOT NULL AND NOT (
      json_valid(payload_json)
      AND NOT regexp_matches(payload_json, '[:\[,]\s*-?(NaN|Infinity)\s*[,}\]]')), false) AS json_broken,
    count(*) OVER (PARTITION BY run_id, endpoint, source_url, payload_sha256) AS pair_rows
  FROM success
), batches AS (
  SELECT run_id, endpoint,
    count(*) AS row_count,
    CAST(count(*) FILTER (WHERE null_broken) AS BIGINT) AS null_count,
    CAST(count(*) FILTER (WHERE status_broken) AS BIGINT) AS status_count,
    CAST(count(*) FILTER (WHERE metric_broken) AS BIGINT) AS metric_count,
    CAST(count(*) FILTER (WHERE json_broken) AS BIGINT) AS json_count,
    CAST(count(*) FILTER (WHERE pair_rows > 1) - count(DISTINCT CASE WHEN pair_rows > 1 THEN
      coalesce(source_url, '') || '|' || coalesce(payload_sha256, '') END) AS BIGINT) AS repeat_count
  FROM flagged
  GROUP BY run_id, endpoint
), verdicts AS (
  SELECT *, (null_count = 0 AND status_count = 0 AND metric_count = 0 AND json_count = 0 AND repeat_count = 0) AS passed
  FROM batches
), ranked AS (
  SELECT s.*, row_number() OVER (
    PARTITION BY s.endpoint, s.source_url, s.payload_sha256 ORDER BY s.run_started_at, s.run_id) AS rn
  FROM success s JOIN verdicts v ON s.run_id = v.run_id AND s.endpoint = v.endpoint
  WHERE v.passed
), history AS (
  SELECT
    endpoint,
    TRY_CAST(nullif(regexp_extract(source_url, '/([0-9]+)/?$', 1), '') AS BIGINT) AS resource_id,
    CASE WHEN json_type(payload_json, '$.name') = 'VARCHAR' THEN payload_json ->> '$.name' END AS resource_name,
    source_url, http_status, payload_json, payload_sha256, source_observed_at, response_bytes, duration_ms,
    attempt_count, etag, last_modified, run_started_at AS ingested_at, run_id
  FROM ranked
  WHERE rn = 1
)
, newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_url
      ORDER BY source_observed_at DESC, ingested_at DESC, payload_sha256 DESC) AS rn
    FROM history
  )
  WHERE rn = 1
)
