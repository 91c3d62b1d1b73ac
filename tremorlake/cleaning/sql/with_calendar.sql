-- The rows of `raw`, which the calling statement defines, with the parts of their time.
SELECT
    id,
    ids,
    sources,
    time,
    updated,
    year(time)::INTEGER AS year,
    month(time)::INTEGER AS month,
    day(time)::INTEGER AS day,
    dayname(time) AS day_of_week,
    * EXCLUDE (id, ids, sources, time, updated)
FROM raw
