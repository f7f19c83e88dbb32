-- Per run and endpoint: advertised count of the first page, page count, distinct and rejected URLs, validity.
WITH pages AS (
  SELECT run_id, endpoint,
    TRY_CAST(nullif(regexp_extract(page_url, '[?&]offset=([^&#]*)', 1), '') AS BIGINT) AS page_offset,
    CASE WHEN json_type(body, '$.count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.count') AS BIGINT) END AS advertised,
    coalesce(json_type(body, '$.count') IN ('BIGINT', 'UBIGINT'), false)
      AND coalesce(json_type(body, '$.results') = 'ARRAY', false)
      AND coalesce(json_type(body, '$.next') IN ('NULL', 'VARCHAR') OR json_type(body, '$.next') IS NULL, false)
      AND coalesce(list_bool_and(list_transform(json_extract(body, '$.results[*]'),
            lambda r: coalesce(json_type(r, '$.url') = 'VARCHAR', false))), true) AS page_valid,
    body
  FROM list_pages
), urls AS (
  SELECT DISTINCT run_id, endpoint, json_extract_string(r, '$.url') AS url
  FROM (SELECT run_id, endpoint, unnest(json_extract(body, '$.results[*]')) AS r FROM pages WHERE json_type(body, '$.results') = 'ARRAY')
  WHERE json_type(r, '$.url') = 'VARCHAR'
), url_counts AS (
  SELECT run_id, endpoint, count(*) AS discovered_count,
    count(*) FILTER (WHERE NOT coalesce(lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*)://', 1)) = 'https'
      AND lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]*)', 1)) = 'dexapi.example.test', false)) AS rejected_count
  FROM urls GROUP BY run_id, endpoint
)
SELECT p.run_id, p.endpoint,
  arg_min(p.advertised, p.page_offset) AS list_count,
  count(*) AS page_count,
  coalesce(any_value(u.discovered_count), 0) AS discovered_count,
  coalesce(any_value(u.rejected_count), 0) AS rejected_count,
  bool_and(p.page_valid) AS is_valid
FROM pages p LEFT JOIN url_counts u ON u.run_id = p.run_id AND u.endpoint = p.endpoint
GROUP BY p.run_id, p.endpoint
