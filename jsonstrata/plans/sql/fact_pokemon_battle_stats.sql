-- needs: dim_pokemon silver_pokemon_stat silver_pokemon_type silver_type silver_type_damage_relation
-- Battle statistics: stats pivoted, total, offence label and combined multipliers over a dense attacker set.
SELECT 'battle-stats|' || r.ruleset_id || '|' || p.pokemon_id AS pokemon_battle_stats_key,
  'ruleset|' || r.ruleset_id AS ruleset_key, p.pokemon_key, p.pokemon_id, p.localized_name AS pokemon_name,
  s.hp, s.attack, s.defense, s.special_attack, s.special_defense, s.speed, s.base_stat_total,
  CASE WHEN s.attack >= s.special_attack THEN 'physical' ELSE 'special' END AS primary_offense,
  m.weaknesses, m.resistances, m.immunities
FROM dim_pokemon p
JOIN (
  SELECT pokemon_id,
    max(CASE WHEN stat_name = 'hp' THEN base_stat END) AS hp,
    max(CASE WHEN stat_name = 'attack' THEN base_stat END) AS attack,
    max(CASE WHEN stat_name = 'defense' THEN base_stat END) AS defense,
    max(CASE WHEN stat_name = 'special-attack' THEN base_stat END) AS special_attack,
    max(CASE WHEN stat_name = 'special-defense' THEN base_stat END) AS special_defense,
    max(CASE WHEN stat_name = 'speed' THEN base_stat END) AS speed,
    CAST(sum(base_stat) AS INTEGER) AS base_stat_total
  FROM silver_pokemon_stat GROUP BY pokemon_id
) s ON s.pokemon_id = p.pokemon_id
JOIN (
  SELECT pokemon_id,
    coalesce(list_sort(list({'type_id': type_id, 'name': type_name, 'multiplier': m}) FILTER (WHERE m > 1)), []) AS weaknesses,
    coalesce(list_sort(list({'type_id': type_id, 'name': type_name, 'multiplier': m}) FILTER (WHERE m > 0 AND m < 1)), []) AS resistances,
    coalesce(list_sort(list({'type_id': type_id, 'name': type_name, 'multiplier': m}) FILTER (WHERE m = 0)), []) AS immunities
  FROM (
    SELECT pt.pokemon_id, a.type_id, a.type_name, product(CAST(coalesce(e.damage_multiplier, 1.0) AS DOUBLE)) AS m
    FROM silver_pokemon_type pt
    CROSS JOIN silver_type a
    LEFT JOIN silver_type_damage_relation e ON e.source_type_id = a.type_id AND e.target_type_id = pt.type_id
    GROUP BY pt.pokemon_id, a.type_id, a.type_name
  )
  GROUP BY pokemon_id
) m ON m.pokemon_id = p.pokemon_id
CROSS JOIN rulesets r
