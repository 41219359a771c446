-- uses: product_grid
SELECT branch_cd, prod_cd, CASE
    WHEN NOT is_present THEN 'delete'
    WHEN (lag(is_present) OVER in_time) IS NOT TRUE THEN 'insert'
    WHEN lag([cms_qty, wms_qty, waiting_qty]) OVER in_time IS DISTINCT FROM [cms_qty, wms_qty, waiting_qty]
            THEN 'update'
    ELSE 'keep' END AS action, cms_qty, wms_qty, waiting_qty
FROM product_grid
WINDOW in_time AS (PARTITION BY branch_cd, prod_cd ORDER BY snapshot_ts)
QUALIFY next_ts IS NULL AND (is_present OR lag(is_present) OVER in_time)
