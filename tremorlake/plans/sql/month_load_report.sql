WITH responses AS (
    SELECT
        *,
        date_trunc('month', start_date)::DATE AS window_start,
        bool_or(is_good) OVER (PARTITION BY window_start, request_id) AS is_answered
    FROM {{opened_responses}}
),
months AS (
    SELECT range::DATE AS window_start
    FROM range(DATE '2020-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)
)
SELECT
    window_start,
    last_day(window_start) AS window_end,
    count(*) FILTER (is_good) AS good_responses,
    count(*) FILTER (NOT is_good) AS failed_responses,
    coalesce(sum(len(features)), 0)::BIGINT AS records,
    count(DISTINCT request_id) FILTER (NOT is_answered) AS open_requests,
    CASE
        WHEN good_responses + failed_responses = 0 THEN 'missing'
        WHEN good_responses = 0 THEN 'failed'
        WHEN open_requests > 0 THEN 'partial'
        ELSE 'complete'
    END AS outcome
FROM months
LEFT JOIN responses USING (window_start)
GROUP BY window_start
ORDER BY window_start
