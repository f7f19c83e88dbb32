-- needs: silver_pokemon silver_pokemon_species silver_pokemon_type silver_pokemon_stat silver_pokemon_ability
-- needs: silver_pokemon_move silver_type silver_stat silver_ability silver_move silver_type_damage_relation
-- Broken cross-table rules with the number of violating rows.
SELECT rule_name, violation_count FROM (
  SELECT 'pokemon.species_id -> pokemon_species.species_id' AS rule_name, count(*) AS violation_count
    FROM silver_pokemon p WHERE p.species_id IS NOT NULL AND p.species_id NOT IN (SELECT species_id FROM silver_pokemon_species WHERE species_id IS NOT NULL)
  UNION ALL SELECT 'pokemon_type.pokemon_id -> pokemon.pokemon_id', count(*) FROM silver_pokemon_type r
    WHERE NOT EXISTS (SELECT 1 FROM silver_pokemon p WHERE p.pokemon_id = r.pokemon_id)
  UNION ALL SELECT 'pokemon_type.type_id -> type.type_id', count(*) FROM silver_pokemon_type r
    WHERE NOT EXISTS (SELECT 1 FROM silver_type p WHERE p.type_id = r.type_id)
  UNION ALL SELECT 'pokemon_stat.pokemon_id -> pokemon.pokemon_id', count(*) FROM silver_pokemon_stat r
    WHERE NOT EXISTS (SELECT 1 FROM silver_pokemon p WHERE p.pokemon_id = r.pokemon_id)
  UNION ALL SELECT 'pokemon_stat.stat_id -> stat.stat_id', count(*) FROM silver_pokemon_stat r
    WHERE NOT EXISTS (SELECT 1 FROM silver_stat p WHERE p.stat_id = r.stat_id)
  UNION ALL SELECT 'pokemon_ability.pokemon_id -> pokemon.pokemon_id', count(*) FROM silver_pokemon_ability r
    WHERE NOT EXISTS (SELECT 1 FROM silver_pokemon p WHERE p.pokemon_id = r.pokemon_id)
  UNION ALL SELECT 'pokemon_ability.ability_id -> ability.ability_id', count(*) FROM silver_pokemon_ability r
    WHERE NOT EXISTS (SELECT 1 FROM silver_ability p WHERE p.ability_id = r.ability_id)
  UNION ALL SELECT 'pokemon_move.pokemon_id -> pokemon.pokemon_id', count(*) FROM silver_pokemon_move r
    WHERE NOT EXISTS (SELECT 1 FROM silver_pokemon p WHERE p.pokemon_id = r.pokemon_id)
  UNION ALL SELECT 'pokemon_move.move_id -> move.move_id', count(*) FROM silver_pokemon_move r
    WHERE NOT EXISTS (SELECT 1 FROM silver_move p WHERE p.move_id = r.move_id)
  UNION ALL SELECT 'type_damage_relation.source_type_id -> type.type_id', count(*) FROM silver_type_damage_relation r
    WHERE NOT EXISTS (SELECT 1 FROM silver_type p WHERE p.type_id = r.source_type_id)
  UNION ALL SELECT 'type_damage_relation.target_type_id -> type.type_id', count(*) FROM silver_type_damage_relation r
    WHERE NOT EXISTS (SELECT 1 FROM silver_type p WHERE p.type_id = r.target_type_id)
  UNION ALL SELECT 'pokemon must have at least one type', count(*) FROM silver_pokemon p
    WHERE NOT EXISTS (SELECT 1 FROM silver_pokemon_type r WHERE r.pokemon_id = p.pokemon_id)
  UNION ALL SELECT 'pokemon must have stats', count(*) FROM silver_pokemon p
    WHERE NOT EXISTS (SELECT 1 FROM silver_pokemon_stat r WHERE r.pokemon_id = p.pokemon_id)
  UNION ALL SELECT 'default pokemon must have exactly six stats', count(*) FROM silver_pokemon p
    WHERE p.is_default AND (SELECT count(*) FROM silver_pokemon_stat r WHERE r.pokemon_id = p.pokemon_id) <> 6
)
WHERE violation_count > 0
