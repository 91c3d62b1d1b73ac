-- Every response, with whether it is good and, if so, its list of features.
SELECT
    * EXCLUDE (body, document),
    coalesce(json_type(document) = 'OBJECT', false) AS is_good,
    CASE
        WHEN json_type(document, '$.features') = 'ARRAY'
            THEN json_extract(document, '$.features[*]')
        ELSE []
    END AS features
FROM (
    SELECT *, CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS document
    FROM feed_responses
)
