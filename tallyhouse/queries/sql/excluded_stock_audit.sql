-- uses: product_dimension, located_lots
WITH links AS (FROM branch_warehouse WHERE comp_cd IS NOT NULL AND branch_cd IS NOT NULL),
judged(table_name, prod_cd, qty, own_reason) AS (
    SELECT 'ledger_stock', prod_cd, stock_qty, CASE
        WHEN NOT EXISTS (FROM links WHERE links.whouse_cd = s.whouse_cd) THEN 'unknown_warehouse'
        WHEN NOT EXISTS (FROM links WHERE links.whouse_cd = s.whouse_cd AND whouse_nm NOT ILIKE 'TROUBLE%')
            THEN 'trouble_warehouse'
        WHEN trbl_yn IS DISTINCT FROM 0 THEN 'flagged' END
    FROM ledger_stock s
    UNION ALL
    SELECT 'location_detail', prod_cd, qty, CASE
        WHEN site_cd = 'HOME' AND loc_barcode = '999000000000' THEN 'adjustment_zone'
        WHEN NOT EXISTS (FROM located_lots l WHERE l.site_cd = d.site_cd AND l.loc_barcode = d.loc_barcode)
            THEN 'unknown_location' END
    FROM location_detail d
    UNION ALL
    SELECT 'waiting_moves', prod_cd, io_qty,
        CASE WHEN NOT EXISTS (FROM links WHERE links.branch_cd = w.branch_cd) THEN 'unknown_branch' END
    FROM waiting_moves w
),
reasons AS (
    SELECT *, CASE
        WHEN prod_cd IN (SELECT prod_cd FROM product_dimension) THEN coalesce(own_reason, 'counted')
        ELSE 'unlisted_product' END AS reason
    FROM judged
)
SELECT table_name, reason, count(*) AS row_count, count(DISTINCT prod_cd) AS product_count, sum(coalesce(qty, 0)) AS qty
FROM reasons
GROUP BY ALL
