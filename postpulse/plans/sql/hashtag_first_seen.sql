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
)
, uses AS (
  SELECT folded AS hashtag, event_time, username
  FROM tokens WHERE starts_with(token, '#') AND units >= 2 AND event_time IS NOT NULL
),
firsts AS (
  SELECT hashtag, min(event_time) AS first_seen, max(event_time) AS last_seen,
         count(*) AS occurrences, count(DISTINCT username) AS outlets
  FROM uses GROUP BY 1
)
SELECT f.hashtag, f.first_seen,
       (SELECT min(u.username) FROM uses u WHERE u.hashtag = f.hashtag AND u.event_time = f.first_seen) AS first_outlet,
       f.last_seen, f.occurrences, f.outlets
FROM firsts f ORDER BY first_seen, hashtag
