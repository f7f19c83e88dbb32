-- Damage multipliers that changed between consecutive stored versions of a type.
{raw_history}
, tv AS (
  SELECT *, row_number() OVER (PARTITION BY type_id ORDER BY source_observed_at, ingested_at, payload_sha256) AS version
  FROM (
    SELECT CASE WHEN json_type(payload_json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.id') AS BIGINT) END AS type_id,
      payload_json, source_observed_at, ingested_at, payload_sha256
    FROM history WHERE endpoint = 'type'
  )
  WHERE type_id IS NOT NULL
), lists AS (
  SELECT type_id, version, 0 AS list_order, CAST(2.0 AS DECIMAL(3,1)) AS w, json_extract(payload_json, '$.damage_relations.double_damage_to[*]') AS l FROM tv
  UNION ALL
  SELECT type_id, version, 1, CAST(0.5 AS DECIMAL(3,1)), json_extract(payload_json, '$.damage_relations.half_damage_to[*]') FROM tv
  UNION ALL
  SELECT type_id, version, 2, CAST(0.0 AS DECIMAL(3,1)), json_extract(payload_json, '$.damage_relations.no_damage_to[*]') FROM tv
), listed AS (
  SELECT type_id, version, list_order, pos, w,
    TRY_CAST(nullif(regexp_extract(json_extract_string(l[pos], '$.url'), '/([0-9]+)/?$', 1), '') AS BIGINT) AS target
  FROM (SELECT *, unnest(generate_series(1, len(l))) AS pos FROM lists WHERE len(l) > 0)
), edges AS (
  SELECT type_id, version, target, arg_min(w, list_order * 1000000 + pos) AS m
  FROM listed WHERE target IS NOT NULL GROUP BY type_id, version, target
), prev AS (
  SELECT type_id, version + 1 AS version, target, m FROM edges
), pairs AS (
  SELECT coalesce(c.type_id, p.type_id) AS type_id, coalesce(c.version, p.version) AS version,
    coalesce(c.target, p.target) AS target, coalesce(p.m, 1.0) AS old_m, coalesce(c.m, 1.0) AS new_m
  FROM edges c FULL OUTER JOIN prev p ON p.type_id = c.type_id AND p.version = c.version AND p.target = c.target
)
SELECT pairs.type_id AS attacking_type_id, target AS defending_type_id, tv.source_observed_at AS changed_at,
  CAST(old_m AS DECIMAL(3,1)) AS old_multiplier, CAST(new_m AS DECIMAL(3,1)) AS new_multiplier
FROM pairs JOIN tv ON tv.type_id = pairs.type_id AND tv.version = pairs.version
WHERE pairs.version > 1 AND old_m <> new_m
