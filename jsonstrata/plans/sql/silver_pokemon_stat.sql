-- One row per base stat value of each creature's newest version.
SELECT * FROM (
  SELECT
    CASE WHEN json_type(payload_json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.id') AS BIGINT) END AS pokemon_id,
    TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(e, '$.stat.url') = 'VARCHAR' THEN json_extract_string(e, '$.stat.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS stat_id,
    CASE WHEN json_type(e, '$.stat.name') = 'VARCHAR' THEN json_extract_string(e, '$.stat.name') END AS stat_name,
    CASE WHEN json_type(e, '$.base_stat') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.base_stat') AS INTEGER) END AS base_stat,
    CASE WHEN json_type(e, '$.effort') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.effort') AS INTEGER) END AS effort,
    source_url, payload_sha256 AS source_payload_sha256, source_observed_at
  FROM (SELECT *, unnest(json_extract(payload_json, '$.stats[*]')) AS e FROM newest WHERE endpoint = 'pokemon')
)
WHERE pokemon_id IS NOT NULL AND stat_id IS NOT NULL AND stat_name IS NOT NULL AND base_stat >= 0 AND effort >= 0
