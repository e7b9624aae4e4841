WITH docs AS (
  SELECT doc_id, fetched_at, CAST(body AS JSON) AS j FROM raw_feed
  WHERE starts_with(endpoint, 'api/v2/snapshot') AND http_status = 200 AND body IS NOT NULL AND json_valid(body)
),
st AS (SELECT d.doc_id, d.fetched_at, s.key AS state, s.value AS sv FROM docs d, json_each(d.j) s)
SELECT doc_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, state,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(sv, '$.delta.tested'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(sv, '$.delta.tested'), '$')), '\.0+$', '') AS BIGINT) END AS delta_tested,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(sv, '$.delta.confirmed'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(sv, '$.delta.confirmed'), '$')), '\.0+$', '') AS BIGINT) END AS delta_confirmed,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(sv, '$.delta.recovered'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(sv, '$.delta.recovered'), '$')), '\.0+$', '') AS BIGINT) END AS delta_recovered,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(sv, '$.delta.deceased'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(sv, '$.delta.deceased'), '$')), '\.0+$', '') AS BIGINT) END AS delta_deceased,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(sv, '$.delta.vaccinated1'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(sv, '$.delta.vaccinated1'), '$')), '\.0+$', '') AS BIGINT) END AS delta_vaccinated1,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(sv, '$.delta.vaccinated2'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(sv, '$.delta.vaccinated2'), '$')), '\.0+$', '') AS BIGINT) END AS delta_vaccinated2,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(sv, '$.delta7.tested'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(sv, '$.delta7.tested'), '$')), '\.0+$', '') AS BIGINT) END AS delta7_tested,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(sv, '$.delta7.confirmed'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(sv, '$.delta7.confirmed'), '$')), '\.0+$', '') AS BIGINT) END AS delta7_confirmed,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(sv, '$.delta7.recovered'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(sv, '$.delta7.recovered'), '$')), '\.0+$', '') AS BIGINT) END AS delta7_recovered,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(sv, '$.delta7.deceased'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(sv, '$.delta7.deceased'), '$')), '\.0+$', '') AS BIGINT) END AS delta7_deceased,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(sv, '$.delta7.vaccinated1'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(sv, '$.delta7.vaccinated1'), '$')), '\.0+$', '') AS BIGINT) END AS delta7_vaccinated1,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(sv, '$.delta7.vaccinated2'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(sv, '$.delta7.vaccinated2'), '$')), '\.0+$', '') AS BIGINT) END AS delta7_vaccinated2,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(sv, '$.total.tested'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(sv, '$.total.tested'), '$')), '\.0+$', '') AS BIGINT) END AS total_tested,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(sv, '$.total.confirmed'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(sv, '$.total.confirmed'), '$')), '\.0+$', '') AS BIGINT) END AS total_confirmed,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(sv, '$.total.recovered'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(sv, '$.total.recovered'), '$')), '\.0+$', '') AS BIGINT) END AS total_recovered,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(sv, '$.total.deceased'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(sv, '$.total.deceased'), '$')), '\.0+$', '') AS BIGINT) END AS total_deceased,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(sv, '$.total.vaccinated1'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(sv, '$.total.vaccinated1'), '$')), '\.0+$', '') AS BIGINT) END AS total_vaccinated1,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(sv, '$.total.vaccinated2'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(sv, '$.total.vaccinated2'), '$')), '\.0+$', '') AS BIGINT) END AS total_vaccinated2,
       CASE WHEN regexp_matches(trim(json_extract_string(sv, '$.meta.date')), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN CAST(try_strptime(trim(json_extract_string(sv, '$.meta.date')), '%Y-%m-%d') AS DATE) END AS meta_date,
       CASE WHEN regexp_matches(trim(json_extract_string(sv, '$.meta.last_updated')),
                                '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?([+-][0-9]{2}:?[0-9]{2}|Z)$')
            THEN CAST(TRY_CAST(trim(json_extract_string(sv, '$.meta.last_updated')) AS TIMESTAMPTZ) AS TIMESTAMP) END AS meta_last_updated,
       CASE WHEN regexp_matches(trim(json_extract_string(json_extract(sv, '$.meta.population'), '$')), '^-?[0-9]+(\.0+)?$')
            THEN TRY_CAST(regexp_replace(trim(json_extract_string(json_extract(sv, '$.meta.population'), '$')), '\.0+$', '') AS BIGINT) END AS meta_population,
       CASE WHEN regexp_matches(trim(json_extract_string(sv, '$.meta.tested.date')), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN CAST(try_strptime(trim(json_extract_string(sv, '$.meta.tested.date')), '%Y-%m-%d') AS DATE) END AS meta_tested_date,
       json_extract_string(sv, '$.meta.tested.source') AS meta_tested_source,
       CASE WHEN regexp_matches(trim(json_extract_string(sv, '$.meta.vaccinated.date')), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN CAST(try_strptime(trim(json_extract_string(sv, '$.meta.vaccinated.date')), '%Y-%m-%d') AS DATE) END AS meta_vaccinated_date
FROM st
WHERE json_extract(sv, '$.delta') IS NOT NULL OR json_extract(sv, '$.delta7') IS NOT NULL
   OR json_extract(sv, '$.total') IS NOT NULL OR json_extract(sv, '$.meta') IS NOT NULL
