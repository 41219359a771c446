-- The stock position of company :company at branch :branch, or at all its branches if :branch is null.
-- A replacement must return prod_cd, prod_nm, cms_total_qty, wms_total_qty and waiting_qty.
-- The other variables are the site's rules, under the names that they have in the settings file.
WITH links AS (
    SELECT whouse_cd, whouse_nm, branch_cd
    FROM branch_warehouse
    WHERE comp_cd = :company AND branch_cd = coalesce(:branch, branch_cd)
),

places AS (
    SELECT site_cd, loc_barcode, if(site_cd = :home_site, :head_office_branch, branch_cd) AS branch_cd
    FROM location_type
    WHERE (:company = :home_company AND site_cd = :home_site AND loc_barcode <> :adjustment_zone)
       OR (:company = :overseas_company AND site_cd = :overseas_site)
),

-- Every lot and movement in one list, so that a single aggregation totals them all.
lots AS (
    SELECT branch_cd, prod_cd, stock_qty AS book_qty, NULL AS loc_qty, NULL AS io_qty
    FROM ledger_stock JOIN links USING (whouse_cd)
    WHERE trbl_yn = 0 AND whouse_nm NOT RLIKE concat(r'(?iu)^\Q', :trouble_prefix)
    UNION ALL
    SELECT branch_cd, prod_cd, NULL, qty, NULL FROM location_detail JOIN places USING (site_cd, loc_barcode)
    UNION ALL
    SELECT branch_cd, prod_cd, NULL, NULL, io_qty FROM waiting_moves
    UNION ALL
    SELECT :head_office_branch, prod_cd, NULL, NULL, NULL FROM robot_stock
),

totals AS (
    SELECT
        branch_cd,
        prod_cd,
        coalesce(sum(book_qty), 0) AS cms_total_qty,
        CASE WHEN :company IN (:home_company, :overseas_company) THEN coalesce(sum(loc_qty), 0) END AS loc_qty,
        coalesce(sum(io_qty), 0) AS waiting_qty,
        if(count(io_qty) > 0, 1, 0) AS has_waiting_qty
    FROM lots JOIN (SELECT DISTINCT branch_cd FROM links) USING (branch_cd)
    GROUP BY branch_cd, prod_cd
),

with_robots AS (
    SELECT totals.*, coalesce(flow.in_qty - flow.out_qty, 0) AS agv1_qty, coalesce(balance.base_qty, 0) AS agv4_qty
    FROM totals
    LEFT JOIN robot_stock AS balance
        ON balance.prod_cd = totals.prod_cd AND balance.feed_cd = 'BALANCE' AND totals.branch_cd = :head_office_branch
    LEFT JOIN robot_stock AS flow
        ON flow.prod_cd = totals.prod_cd AND flow.feed_cd = 'FLOW' AND totals.branch_cd = :head_office_branch
),

stocked AS (
    SELECT *, if(:company = :home_company, agv4_qty + loc_qty + agv1_qty, loc_qty) AS wms_total_qty FROM with_robots
),

products AS (
    SELECT prod_cd, prod_nm, brand_nm, use_yn AS prod_use_yn
    FROM product_master
    JOIN brand_lang USING (brand_cd)
    JOIN product_lang USING (prod_cd, lang_cd)
    WHERE lang_cd = :language
)

SELECT
    branch_cd, prod_cd, prod_nm, brand_nm, prod_use_yn,
    cms_total_qty, wms_total_qty, agv1_qty, agv4_qty, loc_qty, waiting_qty, has_waiting_qty
FROM stocked JOIN products USING (prod_cd)
WHERE cms_total_qty <> 0 OR wms_total_qty <> 0 OR has_waiting_qty = 1
