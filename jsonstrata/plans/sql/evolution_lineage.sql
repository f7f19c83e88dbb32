-- needs: silver_pokemon_species
-- Root and depth of each species' evolves-from chain, following links to published species.
SELECT species_id,
  CASE WHEN in_cycle THEN NULL ELSE cur END AS root_species_id,
  CASE WHEN in_cycle THEN NULL ELSE CAST(depth AS INTEGER) END AS depth,
  in_cycle
FROM (
  WITH RECURSIVE links AS (
    SELECT s.species_id, min(p.species_id) AS parent
    FROM (SELECT DISTINCT species_id, evolves_from_species_id FROM silver_pokemon_species WHERE species_id IS NOT NULL) s
    LEFT JOIN (SELECT DISTINCT species_id FROM silver_pokemon_species) p ON p.species_id = s.evolves_from_species_id
    GROUP BY s.species_id
  ), walk AS (
    SELECT species_id, species_id AS cur, 0 AS depth, [species_id] AS path, false AS in_cycle FROM links
    UNION ALL
    SELECT w.species_id, l.parent, w.depth + 1, list_append(w.path, l.parent), list_contains(w.path, l.parent)
    FROM walk w JOIN links l ON l.species_id = w.cur
    WHERE l.parent IS NOT NULL AND NOT w.in_cycle
  )
  SELECT species_id, arg_max(cur, depth) AS cur, max(depth) AS depth, bool_or(in_cycle) AS in_cycle
  FROM walk GROUP BY species_id
)
