-- needs: silver_type silver_type_translation
-- Type dimension: English display name, else the canonical name.
SELECT 'type|' || t.type_id AS type_key, t.type_id, coalesce(tr.localized_name, t.type_name) AS type_name,
  t.type_name AS canonical_name, t.generation_id, t.generation_name, t.damage_class_id, t.damage_class_name
FROM silver_type t
LEFT JOIN silver_type_translation tr ON tr.type_id = t.type_id AND tr.language_code = 'en'
