-- DuckDB over the posts view.  Tokens: split at U+0020, empty tokens dropped;
-- folded to full upper case (DuckDB's upper keeps ß and ligatures, so they are
-- expanded first); units = UTF-16 length.

SELECT date, hour, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND regexp_full_match(hour, '[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
           AND TRY_CAST(split_part(hour, ':', 1) AS INT) <= 23
           AND TRY_CAST(split_part(hour, ':', 2) AS INT) <= 59
           AND coalesce(TRY_CAST(nullif(split_part(hour, ':', 3), '') AS INT), 0) <= 59
      THEN CAST(try_cast(date AS DATE) AS TIMESTAMP)
           + to_seconds(TRY_CAST(split_part(hour, ':', 1) AS INT) * 3600
                        + TRY_CAST(split_part(hour, ':', 2) AS INT) * 60
                        + coalesce(TRY_CAST(nullif(split_part(hour, ':', 3), '') AS INT), 0))
      END AS event_time FROM posts WHERE text IS NOT NULL
