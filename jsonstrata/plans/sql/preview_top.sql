-- needs: silver_pokemon
SELECT pokemon_id, pokemon_name, height_m, weight_kg FROM silver_pokemon ORDER BY pokemon_id LIMIT 20
