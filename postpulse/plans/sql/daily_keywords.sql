-- DuckDB over the posts view.  Tokens: split at U+0020, empty tokens dropped;
-- folded to full upper case (DuckDB's upper keeps ß and ligatures, so they are
-- expanded first); units = UTF-16 length.
WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND regexp_full_match(hour, '[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
           AND TRY_CAST(split_part(hour, ':', 1) AS INT) <= 23
           AND TRY_CAST(split_part(hour, ':', 2) AS INT) <= 59
           AND coalesce(TRY_CAST(nullif(split_part(hour, ':', 3), '') AS INT), 0) <= 59
      THEN CAST(try_cast(date AS DATE) AS TIMESTAMP)
           + to_seconds(TRY_CAST(split_part(hour, ':', 1) AS INT) * 3600
                        + TRY_CAST(split_part(hour, ':', 2) AS INT) * 60
                        + coalesce(TRY_CAST(nullif(split_part(hour, ':', 3), '') AS INT), 0))
      END AS event_time
  FROM posts WHERE text IS NOT NULL
),
tokens AS (
  SELECT date, hour, username, event_time, token,
         upper(replace(replace(replace(replace(replace(replace(replace(replace(token, 'ß', 'SS'), 'ﬀ', 'FF'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬃ', 'FFI'), 'ﬄ', 'FFL'), 'ﬅ', 'ST'), 'ﬆ', 'ST')) AS folded,
         (length(token) + len(regexp_extract_all(token, '[\x{10000}-\x{10FFFF}]'))) AS units
  FROM (SELECT *, unnest(string_split(text, ' ')) AS token FROM timed)
  WHERE token <> ''
),
daily AS (
  SELECT date, folded AS word, count(*) AS occurrences
  FROM tokens
  WHERE units > 3 AND NOT regexp_matches(folded, '^HTTPS?://')
    AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS DATE) IS NOT NULL
  GROUP BY 1, 2
),
scored AS (
  SELECT date, word, occurrences,
         round(occurrences * ln((SELECT count(DISTINCT date) FROM daily) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM daily
)
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY score DESC, word) AS INT) AS rank,
       word, occurrences, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
ORDER BY date, rank
