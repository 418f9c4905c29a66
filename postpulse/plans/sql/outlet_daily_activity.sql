-- DuckDB over the posts view: records, records with text and strict hashtag uses
-- (tokens split at U+0020 starting with '#', at least two UTF-16 units) per outlet and date.
SELECT username, date, count(*) AS posts, count(text) AS posts_with_text,
       CAST(coalesce(sum((SELECT count(*) FROM unnest(string_split(text, ' ')) AS t(token)
                          WHERE starts_with(token, '#')
                            AND length(token) + len(regexp_extract_all(token, '[\x{10000}-\x{10FFFF}]')) >= 2)), 0) AS BIGINT) AS hashtag_uses
FROM posts GROUP BY 1, 2 ORDER BY username NULLS LAST, date DESC NULLS LAST
