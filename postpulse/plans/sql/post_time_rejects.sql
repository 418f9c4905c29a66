-- DuckDB over the posts view: posts with text whose date or hour cannot be read.

SELECT date, hour, text, source, username, hashtags,
       CASE WHEN d_bad AND h_bad THEN 'date_and_hour' WHEN d_bad THEN 'date' ELSE 'hour' END AS reason
FROM (SELECT *,
        NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS DATE) IS NOT NULL, false) AS d_bad,
        NOT coalesce(regexp_full_match(hour, '[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
          AND TRY_CAST(split_part(hour, ':', 1) AS INT) <= 23
          AND TRY_CAST(split_part(hour, ':', 2) AS INT) <= 59
          AND coalesce(TRY_CAST(nullif(split_part(hour, ':', 3), '') AS INT), 0) <= 59, false) AS h_bad
      FROM posts WHERE text IS NOT NULL)
WHERE d_bad OR h_bad
