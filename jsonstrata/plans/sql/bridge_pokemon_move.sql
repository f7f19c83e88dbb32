-- needs: silver_pokemon_move dim_pokemon dim_move
-- Ways a catalogued creature learns a published move in each ruleset's version group.
SELECT 'pokemon-move|' || r.ruleset_id || '|' || pm.pokemon_id || '|' || pm.move_id || '|' || pm.learn_method_id || '|' || pm.level_learned_at AS pokemon_move_key,
  'pokemon|' || pm.pokemon_id AS pokemon_key, pm.pokemon_id, m.move_key, pm.move_id, m.move_name, m.damage_class_name,
  m.type_id, m.type_name, m.power, m.accuracy_pct, m.expected_power, m.priority, pm.learn_method_id,
  pm.learn_method_name, pm.level_learned_at, 'ruleset|' || r.ruleset_id AS ruleset_key, r.ruleset_id
FROM silver_pokemon_move pm
JOIN rulesets r ON r.version_group_name = pm.version_group_name
JOIN dim_move m ON m.move_id = pm.move_id
WHERE pm.pokemon_id IN (SELECT pokemon_id FROM dim_pokemon)
