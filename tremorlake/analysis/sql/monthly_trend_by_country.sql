WITH counts AS (
    SELECT country, make_date(year, month, 1) AS month_start, count(*) AS quakes
    FROM {{cleaned_catalogue}}
    WHERE year BETWEEN 2020 AND 2025
    GROUP BY ALL
),
calendar AS (
    SELECT
        country,
        unnest(range(DATE '2020-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT DISTINCT country FROM counts)
),
series AS (
    SELECT country, month_start, coalesce(quakes, 0) AS quakes
    FROM calendar
    LEFT JOIN counts USING (country, month_start)
)
SELECT
    *,
    (sum(quakes) OVER months)::BIGINT AS running_total,
    if(month_start >= '2020-12-01', avg(quakes) OVER (months ROWS 11 PRECEDING), NULL)
        AS avg_12_months,
    100 * (quakes / nullif(lag(quakes, 12) OVER months, 0) - 1) AS growth_percentage
FROM series
WINDOW months AS (PARTITION BY country ORDER BY month_start)
