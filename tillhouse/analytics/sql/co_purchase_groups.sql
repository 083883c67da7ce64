WITH RECURSIVE links AS (
    SELECT unnest([style_a, style_b]) AS source, unnest([style_b, style_a]) AS target
    FROM ${basket_style_pairs}
    WHERE baskets_both * 20 >= greatest(baskets_a, baskets_b)
), reached (style_id, origin) AS (
    SELECT style_id, style_id FROM ${style_baskets}
    UNION
    SELECT target, origin FROM reached JOIN links ON source = style_id AND origin < target
)
SELECT style_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY style_id
