-- needs: silver_ability silver_ability_translation
-- Ability dimension: English name and a description by fallback (short effect, effect, flavour text).
SELECT 'ability|' || a.ability_id AS ability_key, a.ability_id, coalesce(tr.localized_name, a.ability_name) AS ability_name,
  a.ability_name AS canonical_name, a.is_main_series, a.generation_id, a.generation_name,
  coalesce(tr.short_effect_text, tr.effect_text, tr.flavor_text) AS description
FROM silver_ability a
LEFT JOIN silver_ability_translation tr ON tr.ability_id = a.ability_id AND tr.language_code = 'en'
