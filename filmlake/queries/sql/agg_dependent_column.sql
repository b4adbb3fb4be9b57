-- uses: join_chain
SELECT director_id, full_name, count(*) AS movies_directed FROM join_chain GROUP BY ALL
