-- needs: dim_pokemon
SELECT count(*) AS row_count, count(DISTINCT pokemon_id) AS distinct_ids, count(DISTINCT pokemon_key) AS distinct_keys
FROM dim_pokemon
