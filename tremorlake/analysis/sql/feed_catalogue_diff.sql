WITH feed AS (SELECT id, max(updated) AS feed_updated FROM {{feed_events}} GROUP BY id),
catalogue AS (SELECT id, max(updated) AS catalogue_updated FROM raw_quakes GROUP BY id)
SELECT
    id,
    feed_updated,
    catalogue_updated,
    CASE
        WHEN catalogue.id IS NULL THEN 'only_feed'
        WHEN feed.id IS NULL THEN 'only_catalogue'
        WHEN feed_updated > coalesce(catalogue_updated, '-infinity') THEN 'feed_newer'
        WHEN catalogue_updated > coalesce(feed_updated, '-infinity') THEN 'catalogue_newer'
        ELSE 'same'
    END AS state
FROM feed
FULL JOIN catalogue USING (id)
