-- needs: dim_pokemon
-- Gate row of the catalog publication.
SELECT 'dim_pokemon' AS product, count(*) AS published_count, technical_null_count, range_violation_count, duplicate_count,
  CASE WHEN technical_null_count = 0 AND range_violation_count = 0 AND duplicate_count = 0 THEN 'SUCCESS' ELSE 'FAILED' END AS status
FROM (
  SELECT
    count(*) FILTER (WHERE pokemon_key IS NULL OR pokemon_id IS NULL OR localized_name IS NULL OR canonical_name IS NULL
      OR height_m IS NULL OR weight_kg IS NULL OR is_default IS NULL OR types IS NULL OR stats IS NULL
      OR abilities IS NULL OR source_max_observed_at IS NULL) AS technical_null_count,
    count(*) FILTER (WHERE pokemon_key <> 'pokemon|' || pokemon_id OR len(types) = 0 OR len(stats) = 0
      OR len(abilities) = 0) AS range_violation_count,
    (SELECT count(*) FROM (SELECT pokemon_key FROM dim_pokemon GROUP BY pokemon_key HAVING count(*) > 1)) AS duplicate_count
  FROM dim_pokemon
), dim_pokemon
GROUP BY technical_null_count, range_violation_count, duplicate_count
