-- Normalised species: rates, five flags and six links including the species it evolves from.
SELECT * FROM (
  SELECT
    CASE WHEN json_type(payload_json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.id') AS BIGINT) END AS species_id,
    CASE WHEN json_type(payload_json, '$.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.name') END AS species_name,
    CASE WHEN json_type(payload_json, '$.order') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.order') AS BIGINT) END AS sort_order,
    CASE WHEN json_type(payload_json, '$.gender_rate') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.gender_rate') AS INTEGER) END AS gender_rate,
    CASE WHEN json_type(payload_json, '$.capture_rate') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.capture_rate') AS INTEGER) END AS capture_rate,
    CASE WHEN json_type(payload_json, '$.base_happiness') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.base_happiness') AS INTEGER) END AS base_happiness,
    CASE WHEN json_type(payload_json, '$.is_baby') = 'BOOLEAN' THEN CAST(json_extract_string(payload_json, '$.is_baby') AS BOOLEAN) END AS is_baby,
    CASE WHEN json_type(payload_json, '$.is_legendary') = 'BOOLEAN' THEN CAST(json_extract_string(payload_json, '$.is_legendary') AS BOOLEAN) END AS is_legendary,
    CASE WHEN json_type(payload_json, '$.is_mythical') = 'BOOLEAN' THEN CAST(json_extract_string(payload_json, '$.is_mythical') AS BOOLEAN) END AS is_mythical,
    CASE WHEN json_type(payload_json, '$.hatch_counter') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.hatch_counter') AS INTEGER) END AS hatch_counter,
    CASE WHEN json_type(payload_json, '$.has_gender_differences') = 'BOOLEAN' THEN CAST(json_extract_string(payload_json, '$.has_gender_differences') AS BOOLEAN) END AS has_gender_differences,
    CASE WHEN json_type(payload_json, '$.forms_switchable') = 'BOOLEAN' THEN CAST(json_extract_string(payload_json, '$.forms_switchable') AS BOOLEAN) END AS forms_switchable,
    TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(payload_json, '$.generation.url') = 'VARCHAR' THEN json_extract_string(payload_json, '$.generation.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS generation_id,
    CASE WHEN json_type(payload_json, '$.generation.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.generation.name') END AS generation_name,
    TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(payload_json, '$.growth_rate.url') = 'VARCHAR' THEN json_extract_string(payload_json, '$.growth_rate.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS growth_rate_id,
    CASE WHEN json_type(payload_json, '$.growth_rate.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.growth_rate.name') END AS growth_rate_name,
    TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(payload_json, '$.color.url') = 'VARCHAR' THEN json_extract_string(payload_json, '$.color.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS color_id,
    CASE WHEN json_type(payload_json, '$.color.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.color.name') END AS color_name,
    TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(payload_json, '$.shape.url') = 'VARCHAR' THEN json_extract_string(payload_json, '$.shape.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS shape_id,
    CASE WHEN json_type(payload_json, '$.shape.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.shape.name') END AS shape_name,
    TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(payload_json, '$.habitat.url') = 'VARCHAR' THEN json_extract_string(payload_json, '$.habitat.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS habitat_id,
    CASE WHEN json_type(payload_json, '$.habitat.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.habitat.name') END AS habitat_name,
    TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(payload_json, '$.evolves_from_species.url') = 'VARCHAR' THEN json_extract_string(payload_json, '$.evolves_from_species.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS evolves_from_species_id,
    CASE WHEN json_type(payload_json, '$.evolves_from_species.name') = 'VARCHAR' THEN json_extract_string(payload_json, '$.evolves_from_species.name') END AS evolves_from_species_name,
    source_url, payload_sha256 AS source_payload_sha256, source_observed_at
  FROM newest
  WHERE endpoint = 'pokemon-species'
)
WHERE species_id IS NOT NULL AND species_name IS NOT NULL
  AND (capture_rate IS NULL OR capture_rate BETWEEN 0 AND 255)
  AND (base_happiness IS NULL OR base_happiness BETWEEN 0 AND 255)
  AND is_baby IS NOT NULL AND is_legendary IS NOT NULL AND is_mythical IS NOT NULL AND has_gender_differences IS NOT NULL AND forms_switchable IS NOT NULL
