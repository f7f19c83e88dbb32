-- needs: bridge_pokemon_move
SELECT ruleset_id, rank, move_id, move_name, learner_count FROM (
  SELECT ruleset_id, move_id, min(move_name) AS move_name, count(DISTINCT pokemon_id) AS learner_count,
    CAST(row_number() OVER (PARTITION BY ruleset_id ORDER BY count(DISTINCT pokemon_id) DESC, move_id) AS INTEGER) AS rank
  FROM bridge_pokemon_move GROUP BY ruleset_id, move_id
) WHERE rank <= 50
