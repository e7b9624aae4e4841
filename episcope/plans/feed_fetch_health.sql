SELECT endpoint, CAST(COUNT(*) AS BIGINT) AS documents,
       CAST(COUNT(*) FILTER (WHERE http_status <> 200) AS BIGINT) AS failed,
       CAST(COUNT(*) FILTER (WHERE http_status = 200 AND (body IS NULL OR NOT json_valid(body))) AS BIGINT) AS unparseable,
       CAST(COUNT(DISTINCT body) AS BIGINT) AS distinct_bodies,
       CAST(min(fetched_at) AS TIMESTAMP) AS first_fetched_at, CAST(max(fetched_at) AS TIMESTAMP) AS last_fetched_at
FROM raw_feed GROUP BY endpoint
