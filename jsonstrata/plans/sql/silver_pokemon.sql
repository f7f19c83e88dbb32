-- Normalised creatures: typed fields of the newest version per URL; every copy of a repeated id is rejected.
SELECT pokemon_id, pokemon_name, base_experience, height_dm,
  CAST(CAST(height_dm AS DECIMAL(20,2)) * 0.1 AS DECIMAL(10,2)) AS height_m,
  weight_hg,
  CAST(CAST(weight_hg AS DECIMAL(20,2)) * 0.1 AS DECIMAL(10,2)) AS weight_kg,
  is_default, sort_order, species_id, species_name, source_url, source_payload_sha256, source_observed_at
FROM (
  SELECT *, count(*) OVER (PARTITION BY pokemon_id) AS id_rows
  FROM (
    SELECT
      CASE WHEN json_type(payload_json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.id') AS BIGINT) END AS pokemon_id,
      CASE WHEN json_type(payload_json, '$.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.name') END AS pokemon_name,
      CASE WHEN json_type(payload_json, '$.base_experience') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.base_experience') AS BIGINT) END AS base_experience,
      CASE WHEN json_type(payload_json, '$.height') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.height') AS BIGINT) END AS height_dm,
      CASE WHEN json_type(payload_json, '$.weight') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.weight') AS BIGINT) END AS weight_hg,
      CASE WHEN json_type(payload_json, '$.is_default') = 'BOOLEAN' THEN CAST(json_extract_string(payload_json, '$.is_default') AS BOOLEAN) END AS is_default,
      CASE WHEN json_type(payload_json, '$.order') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.order') AS BIGINT) END AS sort_order,
      TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(payload_json, '$.species.url') = 'VARCHAR' THEN json_extract_string(payload_json, '$.species.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS species_id,
      CASE WHEN json_type(payload_json, '$.species.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.species.name') END AS species_name,
      source_url, payload_sha256 AS source_payload_sha256, source_observed_at
    FROM newest
    WHERE endpoint = 'pokemon'
  )
)
WHERE pokemon_id IS NOT NULL AND pokemon_name IS NOT NULL AND height_dm >= 0 AND weight_hg >= 0
  AND is_default IS NOT NULL AND (base_experience IS NULL OR base_experience >= 0) AND id_rows = 1
