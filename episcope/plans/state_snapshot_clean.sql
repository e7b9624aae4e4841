SELECT NULLIF(regexp_replace(state, '^\s+|\s+$', '', 'g'), '') AS state,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(delta_tested, '^\s+|\s+$', '', 'g'), ''), '^-?[0-9]+$') THEN TRY_CAST(NULLIF(regexp_replace(delta_tested, '^\s+|\s+$', '', 'g'), '') AS BIGINT) END AS delta_tested,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(delta_vaccinated1, '^\s+|\s+$', '', 'g'), ''), '^-?[0-9]+$') THEN TRY_CAST(NULLIF(regexp_replace(delta_vaccinated1, '^\s+|\s+$', '', 'g'), '') AS BIGINT) END AS delta_vaccinated1,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(delta_vaccinated2, '^\s+|\s+$', '', 'g'), ''), '^-?[0-9]+$') THEN TRY_CAST(NULLIF(regexp_replace(delta_vaccinated2, '^\s+|\s+$', '', 'g'), '') AS BIGINT) END AS delta_vaccinated2,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(delta21_14_confirmed, '^\s+|\s+$', '', 'g'), ''), '^-?[0-9]+$') THEN TRY_CAST(NULLIF(regexp_replace(delta21_14_confirmed, '^\s+|\s+$', '', 'g'), '') AS BIGINT) END AS delta21_14_confirmed,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(delta7_confirmed, '^\s+|\s+$', '', 'g'), ''), '^-?[0-9]+$') THEN TRY_CAST(NULLIF(regexp_replace(delta7_confirmed, '^\s+|\s+$', '', 'g'), '') AS BIGINT) END AS delta7_confirmed,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(delta7_recovered, '^\s+|\s+$', '', 'g'), ''), '^-?[0-9]+$') THEN TRY_CAST(NULLIF(regexp_replace(delta7_recovered, '^\s+|\s+$', '', 'g'), '') AS BIGINT) END AS delta7_recovered,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(delta7_tested, '^\s+|\s+$', '', 'g'), ''), '^-?[0-9]+$') THEN TRY_CAST(NULLIF(regexp_replace(delta7_tested, '^\s+|\s+$', '', 'g'), '') AS BIGINT) END AS delta7_tested,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(delta7_vaccinated1, '^\s+|\s+$', '', 'g'), ''), '^-?[0-9]+$') THEN TRY_CAST(NULLIF(regexp_replace(delta7_vaccinated1, '^\s+|\s+$', '', 'g'), '') AS BIGINT) END AS delta7_vaccinated1,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(delta7_vaccinated2, '^\s+|\s+$', '', 'g'), ''), '^-?[0-9]+$') THEN TRY_CAST(NULLIF(regexp_replace(delta7_vaccinated2, '^\s+|\s+$', '', 'g'), '') AS BIGINT) END AS delta7_vaccinated2,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(meta_date, '^\s+|\s+$', '', 'g'), ''), '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') THEN CAST(try_strptime(NULLIF(regexp_replace(meta_date, '^\s+|\s+$', '', 'g'), ''), '%d-%m-%Y') AS DATE) END AS meta_date,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(meta_last_updated, '^\s+|\s+$', '', 'g'), ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?([+-][0-9]{2}:?[0-9]{2}|Z)$')
            THEN CAST(TRY_CAST(NULLIF(regexp_replace(meta_last_updated, '^\s+|\s+$', '', 'g'), '') AS TIMESTAMPTZ) AS TIMESTAMP) END AS meta_last_updated,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(meta_population, '^\s+|\s+$', '', 'g'), ''), '^-?[0-9]+$') THEN TRY_CAST(NULLIF(regexp_replace(meta_population, '^\s+|\s+$', '', 'g'), '') AS BIGINT) END AS meta_population,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(meta_tested_date, '^\s+|\s+$', '', 'g'), ''), '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') THEN CAST(try_strptime(NULLIF(regexp_replace(meta_tested_date, '^\s+|\s+$', '', 'g'), ''), '%d-%m-%Y') AS DATE) END AS meta_tested_date,
       NULLIF(regexp_replace(meta_tested_source, '^\s+|\s+$', '', 'g'), '') AS meta_tested_source,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(meta_vaccinated_date, '^\s+|\s+$', '', 'g'), ''), '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') THEN CAST(try_strptime(NULLIF(regexp_replace(meta_vaccinated_date, '^\s+|\s+$', '', 'g'), ''), '%d-%m-%Y') AS DATE) END AS meta_vaccinated_date,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(total_confirmed, '^\s+|\s+$', '', 'g'), ''), '^-?[0-9]+$') THEN TRY_CAST(NULLIF(regexp_replace(total_confirmed, '^\s+|\s+$', '', 'g'), '') AS BIGINT) END AS total_confirmed,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(total_deceased, '^\s+|\s+$', '', 'g'), ''), '^-?[0-9]+$') THEN TRY_CAST(NULLIF(regexp_replace(total_deceased, '^\s+|\s+$', '', 'g'), '') AS BIGINT) END AS total_deceased,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(total_recovered, '^\s+|\s+$', '', 'g'), ''), '^-?[0-9]+$') THEN TRY_CAST(NULLIF(regexp_replace(total_recovered, '^\s+|\s+$', '', 'g'), '') AS BIGINT) END AS total_recovered,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(total_tested, '^\s+|\s+$', '', 'g'), ''), '^-?[0-9]+$') THEN TRY_CAST(NULLIF(regexp_replace(total_tested, '^\s+|\s+$', '', 'g'), '') AS BIGINT) END AS total_tested,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(total_vaccinated1, '^\s+|\s+$', '', 'g'), ''), '^-?[0-9]+$') THEN TRY_CAST(NULLIF(regexp_replace(total_vaccinated1, '^\s+|\s+$', '', 'g'), '') AS BIGINT) END AS total_vaccinated1,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(total_vaccinated2, '^\s+|\s+$', '', 'g'), ''), '^-?[0-9]+$') THEN TRY_CAST(NULLIF(regexp_replace(total_vaccinated2, '^\s+|\s+$', '', 'g'), '') AS BIGINT) END AS total_vaccinated2,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(delta_confirmed, '^\s+|\s+$', '', 'g'), ''), '^-?[0-9]+$') THEN TRY_CAST(NULLIF(regexp_replace(delta_confirmed, '^\s+|\s+$', '', 'g'), '') AS BIGINT) END AS delta_confirmed,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(delta_deceased, '^\s+|\s+$', '', 'g'), ''), '^-?[0-9]+$') THEN TRY_CAST(NULLIF(regexp_replace(delta_deceased, '^\s+|\s+$', '', 'g'), '') AS BIGINT) END AS delta_deceased,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(delta_recovered, '^\s+|\s+$', '', 'g'), ''), '^-?[0-9]+$') THEN TRY_CAST(NULLIF(regexp_replace(delta_recovered, '^\s+|\s+$', '', 'g'), '') AS BIGINT) END AS delta_recovered,
       CASE WHEN regexp_matches(NULLIF(regexp_replace(delta7_deceased, '^\s+|\s+$', '', 'g'), ''), '^-?[0-9]+$') THEN TRY_CAST(NULLIF(regexp_replace(delta7_deceased, '^\s+|\s+$', '', 'g'), '') AS BIGINT) END AS delta7_deceased
FROM state_snapshot
