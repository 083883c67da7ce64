-- Expects records(dataset, fields). Adds the fields with nulls as f, and whether all numbers and dates are readable.
WITH nulled AS (
    SELECT *, [CASE WHEN field NOT IN ('', 'NULL', 'null') THEN field END FOR field IN fields] AS f
    FROM records JOIN ${declared_columns} USING (dataset)
)
SELECT
    *,
    len([
        place FOR place IN range(1, len(types) + 1)
        IF f[place] IS NOT NULL AND NOT CASE types[place]
            WHEN 'VARCHAR' THEN true
            WHEN 'DATE' THEN
                regexp_full_match(f[place], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND f[place] >= '0001' AND try_cast(f[place] AS DATE) IS NOT NULL
            ELSE regexp_full_match(f[place], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
        END
    ]) = 0 AS readable
FROM nulled
