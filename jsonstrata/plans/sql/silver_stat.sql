-- Normalised stat definitions.
SELECT * FROM (
  SELECT
    CASE WHEN json_type(payload_json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.id') AS BIGINT) END AS stat_id,
    CASE WHEN json_type(payload_json, '$.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.name') END AS stat_name,
    CASE WHEN json_type(payload_json, '$.game_index') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.game_index') AS INTEGER) END AS game_index,
    CASE WHEN json_type(payload_json, '$.is_battle_only') = 'BOOLEAN' THEN CAST(json_extract_string(payload_json, '$.is_battle_only') AS BOOLEAN) END AS is_battle_only,
    TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(payload_json, '$.move_damage_class.url') = 'VARCHAR' THEN json_extract_string(payload_json, '$.move_damage_class.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS damage_class_id,
    CASE WHEN json_type(payload_json, '$.move_damage_class.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.move_damage_class.name') END AS damage_class_name,
    source_url, payload_sha256 AS source_payload_sha256, source_observed_at
  FROM newest
  WHERE endpoint = 'stat'
)
WHERE stat_id IS NOT NULL AND stat_name IS NOT NULL AND is_battle_only IS NOT NULL
