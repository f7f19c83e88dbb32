-- Top-level keys per endpoint over all stored versions (a key repeated in one body counts once).
{raw_history}
SELECT endpoint, key_name, count(*) AS versions, min(source_observed_at) AS first_seen, max(source_observed_at) AS last_seen
FROM (
  SELECT DISTINCT endpoint, source_url, payload_sha256, source_observed_at, unnest(json_keys(payload_json)) AS key_name
  FROM history
  WHERE json_type(payload_json) = 'OBJECT'
)
GROUP BY endpoint, key_name
