-- DuckDB over the posts view.  Tokens: split at U+0020, empty tokens dropped;
-- folded to full upper case (DuckDB's upper keeps ß and ligatures, so they are
-- expanded first); units = UTF-16 length.

SELECT folded AS hashtag, count(*) AS occurrences
FROM (SELECT upper(replace(replace(replace(replace(replace(replace(replace(replace(token, 'ß', 'SS'), 'ﬀ', 'FF'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬃ', 'FFI'), 'ﬄ', 'FFL'), 'ﬅ', 'ST'), 'ﬆ', 'ST')) AS folded, (length(token) + len(regexp_extract_all(token, '[\x{10000}-\x{10FFFF}]'))) AS units, token
      FROM (SELECT unnest(string_split(text, ' ')) AS token
            FROM (SELECT DISTINCT * FROM posts) WHERE text IS NOT NULL)
      WHERE token <> '')
WHERE starts_with(token, '#') AND units >= 2
GROUP BY 1 ORDER BY occurrences DESC, hashtag
