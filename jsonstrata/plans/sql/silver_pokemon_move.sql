-- One row per way a creature learns a move, from moves[].version_group_details[].
SELECT * FROM (
  SELECT
    CASE WHEN json_type(payload_json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.id') AS BIGINT) END AS pokemon_id,
    TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(m, '$.move.url') = 'VARCHAR' THEN json_extract_string(m, '$.move.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS move_id,
    CASE WHEN json_type(m, '$.move.name') = 'VARCHAR' THEN json_extract_string(m, '$.move.name') END AS move_name,
    TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(v, '$.version_group.url') = 'VARCHAR' THEN json_extract_string(v, '$.version_group.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS version_group_id,
    CASE WHEN json_type(v, '$.version_group.name') = 'VARCHAR' THEN json_extract_string(v, '$.version_group.name') END AS version_group_name,
    TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(v, '$.move_learn_method.url') = 'VARCHAR' THEN json_extract_string(v, '$.move_learn_method.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS learn_method_id,
    CASE WHEN json_type(v, '$.move_learn_method.name') = 'VARCHAR' THEN json_extract_string(v, '$.move_learn_method.name') END AS learn_method_name,
    CASE WHEN json_type(v, '$.level_learned_at') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.level_learned_at') AS INTEGER) END AS level_learned_at,
    CASE WHEN json_type(v, '$.order') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.order') AS INTEGER) END AS sort_order,
    source_url, payload_sha256 AS source_payload_sha256, source_observed_at
  FROM (
    SELECT *, unnest(json_extract(m, '$.version_group_details[*]')) AS v
    FROM (SELECT *, unnest(json_extract(payload_json, '$.moves[*]')) AS m FROM newest WHERE endpoint = 'pokemon')
  )
)
WHERE pokemon_id IS NOT NULL AND move_id IS NOT NULL AND version_group_id IS NOT NULL AND learn_method_id IS NOT NULL
  AND move_name IS NOT NULL AND version_group_name IS NOT NULL AND learn_method_name IS NOT NULL
  AND level_learned_at >= 0
