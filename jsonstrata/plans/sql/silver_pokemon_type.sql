-- One row per type slot of each creature's newest version.
SELECT * FROM (
  SELECT
    CASE WHEN json_type(payload_json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.id') AS BIGINT) END AS pokemon_id,
    CASE WHEN json_type(e, '$.slot') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.slot') AS INTEGER) END AS slot,
    TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(e, '$.type.url') = 'VARCHAR' THEN json_extract_string(e, '$.type.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS type_id,
    CASE WHEN json_type(e, '$.type.name') = 'VARCHAR' THEN json_extract_string(e, '$.type.name') END AS type_name,
    source_url, payload_sha256 AS source_payload_sha256, source_observed_at
  FROM (SELECT *, unnest(json_extract(payload_json, '$.types[*]')) AS e FROM newest WHERE endpoint = 'pokemon')
)
WHERE pokemon_id IS NOT NULL AND slot IS NOT NULL AND type_id IS NOT NULL AND type_name IS NOT NULL
