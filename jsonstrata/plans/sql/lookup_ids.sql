-- needs: fact_pokemon_battle_stats
SELECT pokemon_id, pokemon_name, base_stat_total, primary_offense
FROM fact_pokemon_battle_stats
WHERE ruleset_key = 'ruleset|scarlet-violet|singles|level-50|v1'
  AND pokemon_id IN (
    SELECT DISTINCT pokemon_id FROM fact_pokemon_battle_stats
    WHERE ruleset_key = 'ruleset|scarlet-violet|singles|level-50|v1' ORDER BY pokemon_id LIMIT 3)
ORDER BY pokemon_id
