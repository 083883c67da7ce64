WITH attributes AS (
    SELECT unnest(['store_status', 'perimeter']) AS attribute, unnest([store_status, perimeter]) AS attribute_value
    FROM ${silver_store_full}
)
SELECT
    attribute,
    attribute_value,
    count(*) AS stores,
    coalesce(regexp_matches(attribute_value, '^\d{4}-\d\d-\d\d'), false) AS looks_like_timestamp
FROM attributes
GROUP BY attribute, attribute_value
