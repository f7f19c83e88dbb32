-- needs: silver_type silver_type_damage_relation
-- Dense attacker x defender matrix per ruleset; a missing edge means 1.0.
SELECT 'matchup|' || r.ruleset_id || '|' || a.type_id || '|' || d.type_id AS matchup_key,
  'ruleset|' || r.ruleset_id AS ruleset_key,
  'type|' || a.type_id AS attacking_type_key, a.type_id AS attacking_type_id, a.type_name AS attacking_type_name,
  'type|' || d.type_id AS defending_type_key, d.type_id AS defending_type_id, d.type_name AS defending_type_name,
  CAST(coalesce(e.damage_multiplier, 1.0) AS DECIMAL(3,1)) AS damage_multiplier,
  CASE coalesce(e.damage_multiplier, 1.0) WHEN 0 THEN 'immune' WHEN 0.5 THEN 'resisted' WHEN 2 THEN 'super_effective'
    ELSE 'neutral' END AS matchup_class
FROM rulesets r
CROSS JOIN silver_type a
CROSS JOIN silver_type d
LEFT JOIN silver_type_damage_relation e ON e.source_type_id = a.type_id AND e.target_type_id = d.type_id
