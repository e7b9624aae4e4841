WITH docs AS (
  SELECT doc_id, fetched_at, CAST(body AS JSON) AS j FROM raw_feed
  WHERE starts_with(endpoint, 'api/v2/snapshot') AND http_status = 200 AND body IS NOT NULL AND json_valid(body)
),
st AS (SELECT d.doc_id, d.fetched_at, s.key AS state, s.value AS sv FROM docs d, json_each(d.j) s),
entries AS (
SELECT st.doc_id, CAST(st.fetched_at AS TIMESTAMP) AS fetched_at, st.state, e.key AS district,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(e.value, '$.meta.population'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(e.value, '$.meta.population'), '$')), '\.0+$', '') AS BIGINT) END AS meta_population,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(e.value, '$.total.tested'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(e.value, '$.total.tested'), '$')), '\.0+$', '') AS BIGINT) END AS total_tested,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(e.value, '$.total.confirmed'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(e.value, '$.total.confirmed'), '$')), '\.0+$', '') AS BIGINT) END AS total_confirmed,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(e.value, '$.total.recovered'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(e.value, '$.total.recovered'), '$')), '\.0+$', '') AS BIGINT) END AS total_recovered,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(e.value, '$.total.deceased'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(e.value, '$.total.deceased'), '$')), '\.0+$', '') AS BIGINT) END AS total_deceased,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(e.value, '$.total.vaccinated1'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(e.value, '$.total.vaccinated1'), '$')), '\.0+$', '') AS BIGINT) END AS total_vaccinated1,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(e.value, '$.total.vaccinated2'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(e.value, '$.total.vaccinated2'), '$')), '\.0+$', '') AS BIGINT) END AS total_vaccinated2,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(e.value, '$.delta7.vaccinated1'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(e.value, '$.delta7.vaccinated1'), '$')), '\.0+$', '') AS BIGINT) END AS delta7_vaccinated1,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(e.value, '$.delta7.vaccinated2'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(e.value, '$.delta7.vaccinated2'), '$')), '\.0+$', '') AS BIGINT) END AS delta7_vaccinated2,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(e.value, '$.delta.confirmed'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(e.value, '$.delta.confirmed'), '$')), '\.0+$', '') AS BIGINT) END AS delta_confirmed,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(e.value, '$.delta.recovered'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(e.value, '$.delta.recovered'), '$')), '\.0+$', '') AS BIGINT) END AS delta_recovered,
       json_extract_string(e.value, '$.notes') AS notes
FROM st, json_each(json_extract(st.sv, '$.districts')) e
),
win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state, district ORDER BY fetched_at DESC, doc_id DESC) AS rn
                 FROM entries) WHERE rn = 1
),
old AS (SELECT DISTINCT state, district, meta_population, total_tested, total_confirmed, total_recovered, total_deceased,
               total_vaccinated1, total_vaccinated2, delta7_vaccinated1, delta7_vaccinated2 FROM districts)
SELECT COALESCE(n.state, o.state) AS state, COALESCE(n.district, o.district) AS district,
       COALESCE(n.meta_population, o.meta_population) AS meta_population,
       COALESCE(n.total_tested, o.total_tested) AS total_tested,
       COALESCE(n.total_confirmed, o.total_confirmed) AS total_confirmed,
       COALESCE(n.total_recovered, o.total_recovered) AS total_recovered,
       COALESCE(n.total_deceased, o.total_deceased) AS total_deceased,
       COALESCE(n.total_vaccinated1, o.total_vaccinated1) AS total_vaccinated1,
       COALESCE(n.total_vaccinated2, o.total_vaccinated2) AS total_vaccinated2,
       COALESCE(n.delta7_vaccinated1, o.delta7_vaccinated1) AS delta7_vaccinated1,
       COALESCE(n.delta7_vaccinated2, o.delta7_vaccinated2) AS delta7_vaccinated2
FROM old o FULL OUTER JOIN win n ON o.state = n.state AND o.district = n.district
