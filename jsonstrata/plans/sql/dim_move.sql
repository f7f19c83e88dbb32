-- needs: silver_move silver_move_translation
-- Move dimension with expected power = power * accuracy / 100 (NULL accuracy means 100).
SELECT 'move|' || m.move_id AS move_key, m.move_id, coalesce(tr.localized_name, m.move_name) AS move_name,
  coalesce(tr.short_effect_text, tr.effect_text, tr.flavor_text) AS description,
  m.damage_class_name, m.type_id, m.type_name, m.power, m.accuracy_pct,
  CAST(CAST(m.power AS DECIMAL(18,2)) * coalesce(m.accuracy_pct, 100) * 0.01 AS DECIMAL(10,2)) AS expected_power,
  m.priority, m.pp, m.effect_chance_pct
FROM silver_move m
LEFT JOIN silver_move_translation tr ON tr.move_id = m.move_id AND tr.language_code = 'en'
