-- Normalised abilities with their generation.
SELECT * FROM (
  SELECT
    CASE WHEN json_type(payload_json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.id') AS BIGINT) END AS ability_id,
    CASE WHEN json_type(payload_json, '$.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.name') END AS ability_name,
    CASE WHEN json_type(payload_json, '$.is_main_series') = 'BOOLEAN' THEN CAST(json_extract_string(payload_json, '$.is_main_series') AS BOOLEAN) END AS is_main_series,
    TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(payload_json, '$.generation.url') = 'VARCHAR' THEN json_extract_string(payload_json, '$.generation.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS generation_id,
    CASE WHEN json_type(payload_json, '$.generation.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.generation.name') END AS generation_name,
    source_url, payload_sha256 AS source_payload_sha256, source_observed_at
  FROM newest
  WHERE endpoint = 'ability'
)
WHERE ability_id IS NOT NULL AND ability_name IS NOT NULL AND is_main_series IS NOT NULL
