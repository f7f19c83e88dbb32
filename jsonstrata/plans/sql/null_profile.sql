WITH f AS (SELECT * FROM responses UNION ALL SELECT * FROM lookup_responses)
SELECT endpoint, column_name, row_count, null_count FROM (
  SELECT endpoint, count(*) AS row_count,
    count(*) FILTER (WHERE run_id IS NULL) AS run_id,
    count(*) FILTER (WHERE run_started_at IS NULL) AS run_started_at,
    count(*) FILTER (WHERE collector_version IS NULL) AS collector_version,
    count(*) FILTER (WHERE endpoint IS NULL) AS endpoint_,
    count(*) FILTER (WHERE source_url IS NULL) AS source_url,
    count(*) FILTER (WHERE http_status IS NULL) AS http_status,
    count(*) FILTER (WHERE payload_json IS NULL) AS payload_json,
    count(*) FILTER (WHERE source_observed_at IS NULL) AS source_observed_at,
    count(*) FILTER (WHERE response_bytes IS NULL) AS response_bytes,
    count(*) FILTER (WHERE duration_ms IS NULL) AS duration_ms,
    count(*) FILTER (WHERE attempt_count IS NULL) AS attempt_count,
    count(*) FILTER (WHERE etag IS NULL) AS etag,
    count(*) FILTER (WHERE last_modified IS NULL) AS last_modified,
    count(*) FILTER (WHERE error_type IS NULL) AS error_type,
    count(*) FILTER (WHERE error_message IS NULL) AS error_message,
    count(*) FILTER (WHERE is_retriable IS NULL) AS is_retriable
  FROM f GROUP BY endpoint
) UNPIVOT (null_count FOR column_name IN (
  run_id, run_started_at, collector_version, endpoint_ AS 'endpoint', source_url, http_status, payload_json,
  source_observed_at, response_bytes, duration_ms, attempt_count, etag, last_modified, error_type,
  error_message, is_retriable))
