-- Expects kept, whose two source timestamps are text.
WITH parsed AS (
    SELECT
        *,
        [
            CASE WHEN text >= '0001' AND regexp_full_match(
                text, '\d{4}[- ]\d\d[- ]\d\d[- ]([01]\d|2[0-3])\.[0-5]\d\.[0-5]\d\.\d{1,6}'
            ) THEN try_strptime(rpad(replace(text, ' ', '-'), 26, '0'), '%Y-%m-%d-%H.%M.%S.%f') END
            FOR text IN [created_timestamp, updated_timestamp]
        ] AS moments
    FROM kept
)
SELECT * EXCLUDE (moments) REPLACE (moments[1] AS created_timestamp, moments[2] AS updated_timestamp) FROM parsed
