-- uses: product_grid
SELECT
    branch_cd, prod_cd, min(snapshot_ts) AS valid_from, last(next_ts ORDER BY snapshot_ts) AS valid_to,
    cms_qty, wms_qty, waiting_qty
FROM (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY branch_cd, prod_cd, cms_qty, wms_qty, waiting_qty ORDER BY snapshot_ts
    ) AS island
    FROM product_grid
    WHERE is_present
)
GROUP BY branch_cd, prod_cd, cms_qty, wms_qty, waiting_qty, island
