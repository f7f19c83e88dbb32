-- English display name of each type's newest version.
SELECT * FROM (
  SELECT
    CASE WHEN json_type(payload_json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.id') AS BIGINT) END AS type_id,
    TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(n, '$.language.url') = 'VARCHAR' THEN json_extract_string(n, '$.language.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS language_id,
    json_extract_string(n, '$.language.name') AS language_code,
    CASE WHEN json_type(n, '$.name') = 'VARCHAR' THEN json_extract_string(n, '$.name') END AS localized_name,

    source_url, payload_sha256 AS source_payload_sha256, source_observed_at
  FROM (
    SELECT *, unnest(json_extract(payload_json, '$.names[*]')) AS n
    FROM newest WHERE endpoint = 'type'
  )
  WHERE json_extract_string(n, '$.language.name') = 'en'
)
WHERE type_id IS NOT NULL AND language_id IS NOT NULL AND localized_name IS NOT NULL
