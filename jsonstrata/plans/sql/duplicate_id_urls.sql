-- Payload ids carried by the newest versions of more than one URL of an endpoint.
{raw_history}
SELECT endpoint, id, count(*) AS url_count, list_sort(list(source_url)) AS urls
FROM (
  SELECT endpoint, source_url,
    CASE WHEN json_type(payload_json, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(payload_json, '$.id') AS BIGINT) END AS id
  FROM newest
)
WHERE id IS NOT NULL
GROUP BY endpoint, id
HAVING count(*) > 1
