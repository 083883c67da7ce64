WITH baskets AS (SELECT *, count(*) OVER (PARTITION BY style_id) AS style_baskets FROM ${style_baskets})
SELECT
    a.style_id AS style_a,
    b.style_id AS style_b,
    count(*) AS baskets_both,
    a.style_baskets AS baskets_a,
    b.style_baskets AS baskets_b,
    baskets_both / baskets_a AS confidence_a_to_b,
    baskets_both * (SELECT count(DISTINCT transaction_id) FROM baskets) / (baskets_a * baskets_b) AS lift
FROM baskets AS a JOIN baskets AS b ON a.transaction_id = b.transaction_id AND a.style_id < b.style_id
GROUP BY style_a, style_b, baskets_a, baskets_b
HAVING baskets_both >= 3
