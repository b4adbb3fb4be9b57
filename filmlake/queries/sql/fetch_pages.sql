-- uses: page_walk
SELECT seq, request_key AS movie_id, count(size)::INT AS pages_read,
    coalesce(sum(size) FILTER (NOT has_none), 0)::BIGINT AS records, arg_max(reason, len(seen)) AS stop_reason
FROM page_walk
GROUP BY ALL
