-- uses: product_dimension, book_stock, location_stock, robot_quantities, waiting_stock
WITH branches AS (
    SELECT DISTINCT
        comp_cd, branch_cd, CASE comp_cd WHEN 'HQ' THEN 'HOME' WHEN 'OVERSEAS' THEN 'OVERSEAS' END AS site_cd
    FROM branch_warehouse
    WHERE comp_cd IS NOT NULL AND branch_cd IS NOT NULL
),
stocked AS (
    SELECT branch_cd, prod_cd FROM book_stock
    UNION SELECT branch_cd, prod_cd FROM location_stock
    UNION SELECT branch_cd, prod_cd FROM waiting_stock
    UNION SELECT 0, prod_cd FROM robot_quantities
),
parts AS (
    SELECT
        comp_cd, branch_cd, prod_cd, prod_nm, brand_nm, prod_use_yn,
        coalesce(book_qty, 0) AS cms_total_qty,
        coalesce(r.agv1_qty, 0) AS agv1_qty,
        coalesce(r.agv4_qty, 0) AS agv4_qty,
        if(site_cd IS NULL, NULL, coalesce(l.loc_qty, 0)) AS loc_qty,
        coalesce(w.waiting_qty, 0) AS waiting_qty,
        coalesce(w.has_waiting_qty, 0) AS has_waiting_qty
    FROM stocked
    JOIN branches USING (branch_cd)
    JOIN product_dimension USING (prod_cd)
    LEFT JOIN book_stock USING (comp_cd, branch_cd, prod_cd)
    LEFT JOIN location_stock l USING (site_cd, branch_cd, prod_cd)
    LEFT JOIN waiting_stock w USING (branch_cd, prod_cd)
    LEFT JOIN (SELECT *, 0 AS branch_cd FROM robot_quantities) r USING (branch_cd, prod_cd)
)
SELECT
    comp_cd, branch_cd, prod_cd, prod_nm, brand_nm, prod_use_yn, cms_total_qty,
    if(comp_cd = 'HQ', agv4_qty + loc_qty + agv1_qty, loc_qty) AS wms_total_qty,
    agv1_qty, agv4_qty, loc_qty, waiting_qty, has_waiting_qty
FROM parts
WHERE cms_total_qty <> 0 OR wms_total_qty <> 0 OR has_waiting_qty = 1
