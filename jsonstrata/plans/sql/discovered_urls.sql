-- De-duplicated detail URLs per run and endpoint: first sighting by page offset, then position.
SELECT run_id, endpoint, url, name, page_offset, position,
  coalesce(lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*)://', 1)) = 'https'
    AND lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]*)', 1)) = 'dexapi.example.test', false) AS allowed
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, endpoint, url ORDER BY page_offset NULLS FIRST, position) AS rn
  FROM (
    SELECT run_id, endpoint,
      TRY_CAST(nullif(regexp_extract(page_url, '[?&]offset=([^&#]*)', 1), '') AS BIGINT) AS page_offset,
      CAST(i - 1 AS INTEGER) AS position,
      json_extract_string(results[i], '$.url') AS url,
      CASE WHEN json_type(results[i], '$.name') = 'VARCHAR' THEN json_extract_string(results[i], '$.name') END AS name,
      json_type(results[i], '$.url') AS url_type
    FROM (
      SELECT *, generate_subscripts(results, 1) AS i
      FROM (SELECT *, json_extract(body, '$.results[*]') AS results FROM list_pages WHERE json_type(body, '$.results') = 'ARRAY')
    )
  )
  WHERE url_type = 'VARCHAR'
)
WHERE rn = 1
