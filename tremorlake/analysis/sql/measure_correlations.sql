WITH measures AS (
    SELECT
        unnest(['mag', 'depth_km', 'sig', 'nst', 'gap', 'dmin', 'rms', 'magerror', 'magnst',
                'deptherror']) AS name,
        unnest(range(1, 11)) AS place
),
pairs AS (
    SELECT a.name AS measure_a, b.name AS measure_b, a.place AS i, b.place AS j
    FROM measures a
    JOIN measures b ON a.place < b.place
),
measured AS (
    SELECT [mag, depth_km, sig, nst, gap, dmin, rms, magerror, magnst, deptherror] AS v
    FROM raw_quakes
),
ranked AS (
    SELECT
        i, j, v[i] AS a, v[j] AS b,
        (rank() OVER by_a + count(*) OVER by_a) / 2 AS rank_a,
        (rank() OVER by_b + count(*) OVER by_b) / 2 AS rank_b
    FROM pairs
    JOIN measured ON isfinite(v[i]) AND isfinite(v[j])
    WINDOW by_a AS (PARTITION BY i, j ORDER BY v[i]), by_b AS (PARTITION BY i, j ORDER BY v[j])
)
SELECT
    measure_a,
    measure_b,
    count(a) AS observations,
    if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS pearson,
    if(min(a) < max(a) AND min(b) < max(b), corr(rank_a, rank_b), NULL) AS spearman
FROM pairs
LEFT JOIN ranked USING (i, j)
GROUP BY ALL
