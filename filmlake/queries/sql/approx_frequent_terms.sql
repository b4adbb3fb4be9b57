-- uses: build_postings
SELECT term, (SELECT count(*) FROM descriptions) AS description_count, count(*) AS approx_movies
FROM build_postings
GROUP BY term
HAVING count(*) * 100 >= (SELECT count(*) FROM descriptions)
