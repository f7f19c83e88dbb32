-- needs: fact_type_matchup
SELECT ruleset_key, damage_multiplier, count(*) AS cell_count FROM fact_type_matchup GROUP BY ALL
