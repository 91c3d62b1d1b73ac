WITH first_answers AS (
    SELECT response_id
    FROM {{opened_responses}}
    WHERE is_good
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, response_id) = 1
)
SELECT
    date_trunc('month', start_date)::DATE AS load_month,
    count(DISTINCT response_id) AS responses,
    count(*) AS quakes,
    count(DISTINCT id) AS events,
    max(mag) AS max_mag
FROM {{feed_events}}
JOIN first_answers USING (response_id)
GROUP BY ALL
