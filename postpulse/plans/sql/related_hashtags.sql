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
  FROM (SELECT *, row_number() OVER () AS post FROM posts) WHERE text IS NOT NULL
),
tokens AS (
  SELECT post, token,
         upper(replace(replace(replace(replace(replace(replace(replace(replace(token, 'ß', 'SS'), 'ﬀ', 'FF'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬃ', 'FFI'), 'ﬄ', 'FFL'), 'ﬅ', 'ST'), 'ﬆ', 'ST')) AS folded,
         (length(token) + len(regexp_extract_all(token, '[\x{10000}-\x{10FFFF}]'))) AS units
  FROM (SELECT *, unnest(string_split(text, ' ')) AS token FROM timed)
  WHERE token <> ''
),
tagged AS MATERIALIZED (
  SELECT DISTINCT post, folded AS hashtag FROM tokens WHERE starts_with(token, '#') AND units >= 2
),
totals AS (SELECT hashtag, count(*) AS posts FROM tagged GROUP BY 1),
pairs AS (
  SELECT a.hashtag, b.hashtag AS related, count(*) AS posts_together
  FROM tagged a JOIN tagged b ON a.post = b.post AND a.hashtag <> b.hashtag
  GROUP BY 1, 2 HAVING count(*) >= 5
),
scored AS (
  SELECT p.hashtag, related, posts_together, posts_together / (t.posts + r.posts - posts_together) AS similarity
  FROM pairs p JOIN totals t ON t.hashtag = p.hashtag JOIN totals r ON r.hashtag = p.related
)
SELECT hashtag, CAST(row_number() OVER (PARTITION BY hashtag ORDER BY similarity DESC, related) AS INT) AS rank,
       related, posts_together, similarity
FROM scored
QUALIFY rank <= 10
ORDER BY hashtag, rank
