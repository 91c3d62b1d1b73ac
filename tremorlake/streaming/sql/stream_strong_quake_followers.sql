WITH reports AS (SELECT id, country, mag, epoch_us(time) AS t FROM {{timely_reports}})
SELECT
    strong.id AS strong_id,
    follower.id AS follower_id,
    min(follower.t - strong.t) / 1e6 AS delay_seconds
FROM reports AS strong
JOIN reports AS follower USING (country)
WHERE strong.mag >= 6 AND follower.id <> strong.id AND follower.t - strong.t BETWEEN 1 AND 3600e6
GROUP BY ALL
