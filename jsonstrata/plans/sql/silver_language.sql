-- The published language row for the locale en; other named languages are dropped.
SELECT * FROM (
  SELECT
    CASE WHEN json_type(payload_json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.id') AS BIGINT) END AS language_id,
    CASE WHEN json_type(payload_json, '$.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.name') END AS language_code,
    CASE WHEN json_type(payload_json, '$.iso639') = 'VARCHAR' THEN json_extract_string(payload_json, '$.iso639') END AS iso639_code,
    CASE WHEN json_type(payload_json, '$.iso3166') = 'VARCHAR' THEN json_extract_string(payload_json, '$.iso3166') END AS iso3166_code,
    CASE WHEN json_type(payload_json, '$.official') = 'BOOLEAN' THEN CAST(json_extract_string(payload_json, '$.official') AS BOOLEAN) END AS is_official,
    source_url, payload_sha256 AS source_payload_sha256, source_observed_at
  FROM newest
  WHERE endpoint = 'language'
)
WHERE language_code = 'en' AND language_id IS NOT NULL AND is_official IS NOT NULL
