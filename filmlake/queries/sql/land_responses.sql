-- uses: responses
SELECT kind, fetched_at::DATE AS fetch_day, count(*) AS responses, count(*) - count(body) AS null_bodies,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes, min(seq) AS first_seq, max(seq) AS last_seq
FROM responses
GROUP BY ALL
