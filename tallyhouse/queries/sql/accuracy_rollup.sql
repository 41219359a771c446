-- uses: scored_history
SELECT
    (4 - bit_count(grouping(snapshot_month, comp_cd, branch_cd, brand_nm)))::INTEGER AS depth,
    snapshot_month, comp_cd, branch_cd, brand_nm, count(*) AS row_count, count(DISTINCT prod_cd) AS product_count,
    avg(accuracy) AS mean_accuracy, sum(abs(physical_qty - cms_qty)) AS abs_gap_qty
FROM (SELECT *, strftime(snapshot_ts, '%Y-%m') AS snapshot_month FROM scored_history)
GROUP BY ROLLUP (snapshot_month, comp_cd, branch_cd, brand_nm)
