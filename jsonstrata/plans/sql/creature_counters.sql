-- needs: bridge_pokemon_move fact_pokemon_battle_stats silver_pokemon_type silver_type_damage_relation
, moves AS (
  SELECT DISTINCT b.ruleset_key, b.pokemon_id, b.move_id, b.type_id, b.damage_class_name, b.expected_power::DOUBLE AS power,
         CASE b.damage_class_name WHEN 'physical' THEN f.attack WHEN 'special' THEN f.special_attack END AS attack
  FROM bridge_pokemon_move b JOIN fact_pokemon_battle_stats f USING (ruleset_key, pokemon_id)
), against AS (
  SELECT t.pokemon_id, r.source_type_id AS type_id, product(r.damage_multiplier::DOUBLE) AS multiplier
  FROM silver_pokemon_type t JOIN silver_type_damage_relation r ON r.target_type_id = t.type_id GROUP BY ALL
), hits AS (
  SELECT m.ruleset_key, t.pokemon_id, m.pokemon_id AS counter_pokemon_id, m.move_id,
         m.power * coalesce(a.multiplier, 1) * m.attack AS force,
         CASE m.damage_class_name WHEN 'physical' THEN t.defense ELSE t.special_defense END AS defence,
         CASE m.damage_class_name WHEN 'physical' THEN t.special_defense ELSE t.defense END AS other
  FROM moves m JOIN fact_pokemon_battle_stats t ON t.ruleset_key = m.ruleset_key AND t.pokemon_id <> m.pokemon_id
  LEFT JOIN against a ON a.pokemon_id = t.pokemon_id AND a.type_id = m.type_id
  WHERE m.attack IS NOT NULL
), best AS (
  SELECT ruleset_key, pokemon_id, counter_pokemon_id, move_id, force / defence AS damage,
         force * (CASE WHEN other > 0 THEN other ELSE 1 END) AS value
  FROM hits WHERE force > 0 AND defence > 0
  QUALIFY row_number() OVER (PARTITION BY ruleset_key, pokemon_id, counter_pokemon_id ORDER BY value DESC, move_id) = 1
)
SELECT ruleset_key, pokemon_id,
       row_number() OVER (PARTITION BY ruleset_key, pokemon_id ORDER BY value DESC, counter_pokemon_id)::INT AS counter_rank,
       counter_pokemon_id, move_id, damage
FROM best
QUALIFY counter_rank <= 10
