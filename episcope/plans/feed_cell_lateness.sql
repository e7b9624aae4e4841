WITH docs AS (
  SELECT doc_id, endpoint, fetched_at, CAST(body AS JSON) AS j FROM raw_feed
  WHERE starts_with(endpoint, 'api/v2/series') AND http_status = 200 AND body IS NOT NULL AND json_valid(body)
),
st AS (SELECT d.doc_id, d.endpoint, d.fetched_at, s.key AS state, s.value AS sv FROM docs d, json_each(d.j) s),
units AS (
  SELECT doc_id, endpoint, fetched_at, state, CAST(NULL AS VARCHAR) AS district, json_extract(sv, '$.dates') AS dates
  FROM st WHERE json_extract(sv, '$.dates') IS NOT NULL
  UNION ALL
  SELECT st.doc_id, st.endpoint, st.fetched_at, st.state, dd.key, json_extract(dd.value, '$.dates')
  FROM st, json_each(json_extract(st.sv, '$.districts')) dd
),
days AS (SELECT u.doc_id, u.endpoint, u.fetched_at, u.state, u.district, dy.key AS date_key, dy.value AS day
         FROM units u, json_each(u.dates) dy),
blocks AS (
  SELECT doc_id, endpoint, fetched_at, state, district, date_key, b.type, json_extract(day, '$.' || b.block) AS m
  FROM days, (VALUES ('delta', 'Delta'), ('delta7', 'Delta7'), ('total', 'Total')) b(block, type)
),
cells AS (
  SELECT blocks.doc_id, blocks.endpoint, blocks.state, blocks.district, CAST(blocks.date_key AS DATE) AS date, blocks.type,
         upper(substr(c.key, 1, 1)) || substr(c.key, 2) AS status,
         CASE WHEN regexp_matches(trim(json_extract_string(c.value, '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(c.value, '$')), '\.0+$', '') AS BIGINT) END AS count,
         CAST(blocks.fetched_at AS TIMESTAMP) AS fetched_at
  FROM blocks, json_each(blocks.m) c
  WHERE m IS NOT NULL
)
SELECT endpoint, CAST(COUNT(DISTINCT doc_id) AS BIGINT) AS documents, CAST(COUNT(*) AS BIGINT) AS cells,
       CAST(min(date_diff('day', date, CAST(fetched_at AS DATE))) AS BIGINT) AS min_lag_days,
       avg(date_diff('day', date, CAST(fetched_at AS DATE))) AS mean_lag_days,
       CAST(max(date_diff('day', date, CAST(fetched_at AS DATE))) AS BIGINT) AS max_lag_days
FROM cells WHERE date IS NOT NULL
GROUP BY endpoint
