-- uses: product_grid
WITH sequences AS (
    SELECT *, strftime(snapshot_ts, '%Y-%m') AS snapshot_month FROM product_grid
    UNION
    SELECT *, strftime(next_ts, '%Y-%m') FROM product_grid WHERE next_ts IS NOT NULL
),
steps AS (
    SELECT *, coalesce(cms_qty, 0) AS book, coalesce(cms_qty, 0) - lag(coalesce(cms_qty, 0)) OVER (
        PARTITION BY branch_cd, snapshot_month, prod_cd ORDER BY snapshot_ts
    ) AS step
    FROM sequences
)
SELECT
    branch_cd, snapshot_month, prod_cd, arg_min(book, snapshot_ts) AS opening_qty,
    coalesce(sum(step) FILTER (step > 0), 0) AS in_qty, coalesce(sum(-step) FILTER (step < 0), 0) AS out_qty,
    arg_max(book, snapshot_ts) AS closing_qty
FROM steps
GROUP BY ALL
HAVING bool_or(is_present)
