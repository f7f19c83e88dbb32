SELECT 'ruleset|' || ruleset_id AS ruleset_key, * FROM rulesets
