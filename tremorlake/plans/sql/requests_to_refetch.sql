SELECT
    request_id,
    start_date,
    end_date,
    count(*) OVER request AS attempts,
    fetched_at AS last_fetched_at,
    status_code AS last_status_code,
    CASE
        WHEN status_code IS NULL THEN 'no_answer'
        WHEN status_code <> 200 THEN 'http_error'
        ELSE 'unreadable_body'
    END AS last_problem
FROM {{opened_responses}}
WINDOW request AS (PARTITION BY request_id, start_date)
QUALIFY NOT bool_or(is_good) OVER request
    AND row_number() OVER (request ORDER BY fetched_at DESC, response_id DESC) = 1
