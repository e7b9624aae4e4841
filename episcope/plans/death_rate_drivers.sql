WITH monthly AS (
    SELECT place AS state, state || '/' || district AS district, date_trunc('month', date)::DATE AS month,
           coalesce(sum(count) FILTER (WHERE status = 'Confirmed'), 0) AS c,
           coalesce(sum(count) FILTER (WHERE status = 'Deceased'), 0) AS d
    FROM district_series, (VALUES (true), (false)) AS level(own),
         LATERAL (SELECT CASE WHEN own THEN state ELSE 'TT' END AS place)
    WHERE type = 'Delta' AND state <> 'TT'
    GROUP BY ALL
), places AS (
    SELECT state, month, sum(c) AS c, sum(d) AS d FROM monthly GROUP BY ALL
), pairs AS (
    SELECT p1.state, p1.month, p1.c AS pc1, p0.c AS pc0, p1.d AS pd1, p0.d AS pd0
    FROM places p1 JOIN places p0 ON p0.state = p1.state AND p0.month = p1.month - INTERVAL 1 MONTH
    WHERE p1.c > 0 AND p0.c > 0
), districts AS (
    SELECT coalesce(a.state, b.state) AS state, coalesce(a.month, (b.month + INTERVAL 1 MONTH)::DATE) AS month,
           coalesce(a.c, 0) AS c1, coalesce(a.d, 0) AS d1, coalesce(b.c, 0) AS c0, coalesce(b.d, 0) AS d0
    FROM monthly a FULL JOIN monthly b
      ON a.state = b.state AND a.district = b.district AND b.month = a.month - INTERVAL 1 MONTH
)
SELECT p.state, p.month, 100.0 * pd1 / pc1 AS death_rate, 100.0 * pd1 / pc1 - 100.0 * pd0 / pc0 AS change,
       coalesce(sum((100.0 * d1 / c1 - 100.0 * d0 / c0) * (c0 / pc0 + c1 / pc1) / 2) FILTER (WHERE c1 > 0 AND c0 > 0), 0) AS within_effect,
       coalesce(sum((c1 / pc1 - c0 / pc0) * (100.0 * d0 / c0 + 100.0 * d1 / c1) / 2) FILTER (WHERE c1 > 0 AND c0 > 0), 0) AS shift_effect,
       coalesce(sum(100.0 * d1 / pc1 - 100.0 * d0 / pc0) FILTER (WHERE c1 <= 0 OR c0 <= 0), 0) AS other_effect
FROM pairs p JOIN districts USING (state, month)
GROUP BY p.state, p.month, pc1, pc0, pd1, pd0
