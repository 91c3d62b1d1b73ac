WITH versions AS (
    SELECT *, {{magnitude_category}} AS category
    FROM {{update_messages}}
    WHERE updated IS NOT NULL AND mag IS NOT NULL
),
automatic AS (
    SELECT DISTINCT ON (id) * FROM versions WHERE status = 'automatic' ORDER BY updated, message_id
),
reviews AS (
    SELECT DISTINCT ON (a.id)
        coalesce(a.net, 'Unknown') AS net,
        (epoch_ms(r.updated) - epoch_ms(a.updated)) / 60000 AS minutes,
        abs(r.mag - a.mag) AS mag_change,
        r.category <> a.category AS changes_category
    FROM automatic AS a
    JOIN versions AS r ON r.id = a.id AND r.status = 'reviewed' AND r.updated > a.updated
    ORDER BY r.updated, r.message_id
)
SELECT
    net,
    count(*) AS events,
    median(minutes) AS median_review_minutes,
    favg(mag_change) AS mean_abs_mag_change,
    count(*) FILTER (changes_category) AS category_changes
FROM reviews
GROUP BY net
