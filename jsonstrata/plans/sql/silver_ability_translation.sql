-- English name, first English flavour text, effect and short effect of each ability's newest version.
SELECT * FROM (
  SELECT
    CASE WHEN json_type(payload_json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.id') AS BIGINT) END AS ability_id,
    TRY_CAST(nullif(regexp_extract(CASE WHEN json_type(n, '$.language.url') = 'VARCHAR' THEN json_extract_string(n, '$.language.url') END, '/([0-9]+)/?$', 1), '') AS BIGINT) AS language_id,
    json_extract_string(n, '$.language.name') AS language_code,
    CASE WHEN json_type(n, '$.name') = 'VARCHAR' THEN json_extract_string(n, '$.name') END AS localized_name,
    regexp_replace(CASE WHEN json_type(f, '$.flavor_text') = 'VARCHAR' THEN json_extract_string(f, '$.flavor_text') END, '[\n\r\f]+', ' ', 'g') AS flavor_text,
    regexp_replace(CASE WHEN json_type(x, '$.effect') = 'VARCHAR' THEN json_extract_string(x, '$.effect') END, '[\n\r\f]+', ' ', 'g') AS effect_text,
    regexp_replace(CASE WHEN json_type(x, '$.short_effect') = 'VARCHAR' THEN json_extract_string(x, '$.short_effect') END, '[\n\r\f]+', ' ', 'g') AS short_effect_text,
    source_url, payload_sha256 AS source_payload_sha256, source_observed_at
  FROM (
    SELECT *, unnest(json_extract(payload_json, '$.names[*]')) AS n, list_filter(json_extract(payload_json, '$.flavor_text_entries[*]'), lambda x: json_extract_string(x, '$.language.name') = 'en')[1] AS f,
      list_filter(json_extract(payload_json, '$.effect_entries[*]'), lambda x: json_extract_string(x, '$.language.name') = 'en')[1] AS x
    FROM newest WHERE endpoint = 'ability'
  )
  WHERE json_extract_string(n, '$.language.name') = 'en'
)
WHERE ability_id IS NOT NULL AND language_id IS NOT NULL AND localized_name IS NOT NULL
