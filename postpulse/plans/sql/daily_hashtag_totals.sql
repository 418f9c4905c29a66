-- DuckDB over the window_exports view: validated, de-duplicated export rows.
WITH parsed AS (
  SELECT line, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
  FROM window_exports
),
fields AS (
  SELECT
    CASE WHEN json_type(j, '$.inicio') = 'VARCHAR'
         THEN try_strptime(regexp_replace(json_extract_string(j, '$.inicio'), 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z']) END AS window_start,
    CASE WHEN json_type(j, '$.fim') = 'VARCHAR'
         THEN try_strptime(regexp_replace(json_extract_string(j, '$.fim'), 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z']) END AS window_end,
    CASE WHEN json_type(j, '$.conteudo') = 'VARCHAR' THEN json_extract_string(j, '$.conteudo') END AS hashtag,
    CASE WHEN json_type(j, '$.contagem') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.contagem') AS BIGINT) END AS occurrences
  FROM parsed
),
export_rows AS (
  SELECT DISTINCT CAST(timezone('UTC', window_start) AS TIMESTAMP) AS window_start,
                  CAST(timezone('UTC', window_end) AS TIMESTAMP) AS window_end, hashtag, occurrences
  FROM fields
  WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND hashtag IS NOT NULL AND occurrences IS NOT NULL
)
SELECT strftime(window_start, '%Y-%m-%d') AS day, hashtag, CAST(sum(occurrences) AS BIGINT) AS occurrences
FROM export_rows WHERE minute(window_start) = 0 AND second(window_start) = 0
GROUP BY 1, 2 ORDER BY day, occurrences DESC, hashtag
