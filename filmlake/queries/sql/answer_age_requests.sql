-- uses: valid_requests, actor_wins
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY wins DESC, actor_id))::INT AS place,
    actor_id, full_name, wins
FROM valid_requests JOIN actor_wins ON age BETWEEN try_cast(first_input AS DOUBLE) AND try_cast(second_input AS DOUBLE)
WHERE question = 'age'
QUALIFY place <= 20
