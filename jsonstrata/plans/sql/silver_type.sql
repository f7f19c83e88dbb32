-- Normalised types with generation and damage class links.
SELECT * FROM (
  SELECT
    CASE WHEN json_type(payload_json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.id') AS BIGINT) END AS type_id,
    CASE WHEN json_type(payload_json, '$.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.name') END AS type_name,
    TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(payload_json, '$.generation.url') = 'VARCHAR' THEN json_extract_string(payload_json, '$.generation.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS generation_id,
    CASE WHEN json_type(payload_json, '$.generation.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.generation.name') END AS generation_name,
    TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(payload_json, '$.move_damage_class.url') = 'VARCHAR' THEN json_extract_string(payload_json, '$.move_damage_class.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS damage_class_id,
    CASE WHEN json_type(payload_json, '$.move_damage_class.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.move_damage_class.name') END AS damage_class_name,
    source_url, payload_sha256 AS source_payload_sha256, source_observed_at
  FROM newest
  WHERE endpoint = 'type'
)
WHERE type_id IS NOT NULL AND type_name IS NOT NULL
