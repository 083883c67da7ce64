WITH skus AS (
    SELECT sku_id, round(sum(revenue) * 100)::BIGINT AS revenue_cents
    FROM ${sale_lines}
    WHERE sku_id IS NOT NULL
    GROUP BY sku_id
), ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS revenue_rank,
        sum(revenue_cents) OVER best_first AS so_far,
        sum(revenue_cents) OVER () AS whole
    FROM skus
    WINDOW best_first AS (ORDER BY revenue_cents DESC, sku_id)
)
SELECT
    sku_id,
    revenue_cents,
    revenue_rank,
    so_far / nullif(whole, 0) AS cumulative_share,
    CASE
        WHEN (so_far - revenue_cents) * 100 < whole * 80 THEN 'A'
        WHEN (so_far - revenue_cents) * 100 < whole * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
