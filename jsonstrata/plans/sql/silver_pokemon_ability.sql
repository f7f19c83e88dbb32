-- One row per ability slot of each creature's newest version.
SELECT * FROM (
  SELECT
    CASE WHEN json_type(payload_json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.id') AS BIGINT) END AS pokemon_id,
    TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(e, '$.ability.url') = 'VARCHAR' THEN json_extract_string(e, '$.ability.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS ability_id,
    CASE WHEN json_type(e, '$.ability.name') = 'VARCHAR' THEN json_extract_string(e, '$.ability.name') END AS ability_name,
    CASE WHEN json_type(e, '$.slot') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.slot') AS INTEGER) END AS slot,
    CASE WHEN json_type(e, '$.is_hidden') = 'BOOLEAN' THEN CAST(json_extract_string(e, '$.is_hidden') AS BOOLEAN) END AS is_hidden,
    source_url, payload_sha256 AS source_payload_sha256, source_observed_at
  FROM (SELECT *, unnest(json_extract(payload_json, '$.abilities[*]')) AS e FROM newest WHERE endpoint = 'pokemon')
)
WHERE pokemon_id IS NOT NULL AND ability_id IS NOT NULL AND ability_name IS NOT NULL AND slot IS NOT NULL
  AND is_hidden IS NOT NULL
