WITH series AS (SELECT country, month_start, quakes FROM {{monthly_trend_by_country}}),
pairs AS (
    SELECT
        country,
        sum(sign(b.quakes - a.quakes))::BIGINT AS s_statistic,
        median((b.quakes - a.quakes) / datediff('month', a.month_start, b.month_start)) AS slope
    FROM series a
    JOIN series b USING (country)
    WHERE a.month_start < b.month_start
    GROUP BY ALL
),
spread AS (
    SELECT
        country,
        sum(quakes * t)::BIGINT AS quakes,
        (72 * 71 * 149 - sum(t * (t - 1) * (2 * t + 5))) / 18 AS variance
    FROM (SELECT country, quakes, count(*) AS t FROM series GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    country,
    quakes,
    s_statistic,
    slope AS slope_per_month,
    if(s_statistic = 0, 0, (s_statistic - sign(s_statistic)) / sqrt(variance)) AS z_score,
    CASE WHEN z_score > 1.96 THEN 'rising' WHEN z_score < -1.96 THEN 'falling' ELSE 'none' END
        AS trend
FROM pairs
JOIN spread USING (country)
