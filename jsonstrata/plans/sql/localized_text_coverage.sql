-- Per endpoint and language: current resources with a name entry in it, and the entries.
{raw_history}
SELECT endpoint, language_code, count(DISTINCT source_url) AS resources, count(*) AS entries
FROM (
  SELECT endpoint, source_url, json_extract_string(n, '$.language.name') AS language_code
  FROM (SELECT endpoint, source_url, unnest(json_extract(payload_json, '$.names[*]')) AS n FROM newest)
)
WHERE language_code IS NOT NULL
GROUP BY endpoint, language_code
