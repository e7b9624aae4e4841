SELECT regexp_replace(state, '^\s+|\s+$', '', 'g') AS state_code,
       CASE WHEN regexp_matches(regexp_replace(meta_population, '^\s+|\s+$', '', 'g'), '^-?[0-9]+$')
            THEN TRY_CAST(regexp_replace(meta_population, '^\s+|\s+$', '', 'g') AS BIGINT) END AS population
FROM state_snapshot
