-- Outgoing damage edges of each type from its double, half and no-damage lists.
SELECT * FROM (
  SELECT
    CASE WHEN json_type(payload_json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.id') AS BIGINT) END AS source_type_id,
    CASE WHEN json_type(payload_json, '$.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.name') END AS source_type_name,
    TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(e, '$.url') = 'VARCHAR' THEN json_extract_string(e, '$.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS target_type_id,
    CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END AS target_type_name,
    damage_multiplier,
    source_url, payload_sha256 AS source_payload_sha256, source_observed_at
  FROM (
    SELECT *, unnest(json_extract(payload_json, '$.damage_relations.double_damage_to[*]')) AS e, CAST(2.0 AS DECIMAL(3,1)) AS damage_multiplier FROM newest WHERE endpoint = 'type'
    UNION ALL
    SELECT *, unnest(json_extract(payload_json, '$.damage_relations.half_damage_to[*]')), CAST(0.5 AS DECIMAL(3,1)) FROM newest WHERE endpoint = 'type'
    UNION ALL
    SELECT *, unnest(json_extract(payload_json, '$.damage_relations.no_damage_to[*]')), CAST(0.0 AS DECIMAL(3,1)) FROM newest WHERE endpoint = 'type'
  )
)
WHERE source_type_id IS NOT NULL AND source_type_name IS NOT NULL AND target_type_id IS NOT NULL AND target_type_name IS NOT NULL
