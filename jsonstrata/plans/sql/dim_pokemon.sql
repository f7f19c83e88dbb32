-- needs: silver_pokemon silver_pokemon_species silver_pokemon_type silver_pokemon_stat silver_pokemon_ability
-- needs: silver_pokemon_species_translation silver_ability_translation silver_type_translation
-- Catalog: one wide row per creature with at least one ability row, child lists sorted by their fields.
SELECT 'pokemon|' || p.pokemon_id AS pokemon_key, p.pokemon_id,
  coalesce(st.localized_name, p.pokemon_name) AS localized_name, p.pokemon_name AS canonical_name, p.species_id,
  st.genus, st.flavor_text AS description, s.generation_id, s.generation_name, p.height_m, p.weight_kg,
  p.base_experience, p.is_default, s.is_baby, s.is_legendary, s.is_mythical, t.types, k.stats, a.abilities,
  greatest(p.source_observed_at, s.source_observed_at) AS source_max_observed_at
FROM silver_pokemon p
JOIN (
  SELECT pa.pokemon_id, list_sort(list({'slot': pa.slot, 'ability_id': pa.ability_id,
    'name': coalesce(tr.localized_name, pa.ability_name), 'is_hidden': pa.is_hidden})) AS abilities
  FROM silver_pokemon_ability pa
  LEFT JOIN silver_ability_translation tr ON tr.ability_id = pa.ability_id AND tr.language_code = 'en'
  GROUP BY pa.pokemon_id
) a ON a.pokemon_id = p.pokemon_id
LEFT JOIN silver_pokemon_species s ON s.species_id = p.species_id
LEFT JOIN silver_pokemon_species_translation st ON st.species_id = p.species_id AND st.language_code = 'en'
LEFT JOIN (
  SELECT pt.pokemon_id, list_sort(list({'slot': pt.slot, 'type_id': pt.type_id,
    'name': coalesce(tr.localized_name, pt.type_name)})) AS types
  FROM silver_pokemon_type pt
  LEFT JOIN silver_type_translation tr ON tr.type_id = pt.type_id AND tr.language_code = 'en'
  GROUP BY pt.pokemon_id
) t ON t.pokemon_id = p.pokemon_id
LEFT JOIN (
  SELECT pokemon_id, list_sort(list({'stat_id': stat_id, 'name': stat_name, 'base_stat': base_stat, 'effort': effort})) AS stats
  FROM silver_pokemon_stat GROUP BY pokemon_id
) k ON k.pokemon_id = p.pokemon_id
