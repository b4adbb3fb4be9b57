-- uses: movie_wins
-- Movies with their wins. A collation key cut at its first 01 byte ignores case and accents.
SELECT movies.*, coalesce(wins, 0) AS wins,
    regexp_extract(icu_sort_key(title, 'en'), '^((?:..)*?)01', 1) AS title_key
FROM movies LEFT JOIN movie_wins USING (movie_id)
