-- Normalised moves: nullable accuracy, effect chance, pp and power; three links; repeated ids rejected.
SELECT move_id, move_name, accuracy_pct, effect_chance_pct, pp, priority, power,
  damage_class_id, damage_class_name, type_id, type_name, generation_id, generation_name,
  source_url, source_payload_sha256, source_observed_at
FROM (
  SELECT *, count(*) OVER (PARTITION BY move_id) AS id_rows
  FROM (
    SELECT
      CASE WHEN json_type(payload_json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.id') AS BIGINT) END AS move_id,
      CASE WHEN json_type(payload_json, '$.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.name') END AS move_name,
      CASE WHEN json_type(payload_json, '$.accuracy') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.accuracy') AS INTEGER) END AS accuracy_pct,
      CASE WHEN json_type(payload_json, '$.effect_chance') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.effect_chance') AS INTEGER) END AS effect_chance_pct,
      CASE WHEN json_type(payload_json, '$.pp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.pp') AS INTEGER) END AS pp,
      CASE WHEN json_type(payload_json, '$.priority') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.priority') AS INTEGER) END AS priority,
      CASE WHEN json_type(payload_json, '$.power') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.power') AS INTEGER) END AS power,
      TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(payload_json, '$.damage_class.url') = 'VARCHAR' THEN json_extract_string(payload_json, '$.damage_class.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS damage_class_id,
      CASE WHEN json_type(payload_json, '$.damage_class.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.damage_class.name') END AS damage_class_name,
      TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(payload_json, '$.type.url') = 'VARCHAR' THEN json_extract_string(payload_json, '$.type.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS type_id,
      CASE WHEN json_type(payload_json, '$.type.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.type.name') END AS type_name,
      TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(payload_json, '$.generation.url') = 'VARCHAR' THEN json_extract_string(payload_json, '$.generation.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS generation_id,
      CASE WHEN json_type(payload_json, '$.generation.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.generation.name') END AS generation_name,
      source_url, payload_sha256 AS source_payload_sha256, source_observed_at
    FROM newest
    WHERE endpoint = 'move'
  )
)
WHERE move_id IS NOT NULL AND move_name IS NOT NULL AND priority IS NOT NULL AND id_rows = 1
  AND (accuracy_pct IS NULL OR accuracy_pct BETWEEN 0 AND 100)
  AND (effect_chance_pct IS NULL OR effect_chance_pct BETWEEN 0 AND 100)
  AND (pp IS NULL OR pp >= 0) AND (power IS NULL OR power >= 0)
