-- Every product that a branch ever listed, in every snapshot of that branch. The totals are null where it is absent.
-- uses: scored_history, snapshot_calendar
SELECT * EXCLUDE (row_count, previous_row_count), gap_qty IS NOT NULL AS is_present
FROM snapshot_calendar
JOIN (SELECT DISTINCT branch_cd, prod_cd FROM stock_history) USING (branch_cd)
LEFT JOIN (
    SELECT
        branch_cd, snapshot_ts, prod_cd, sum(cms_qty) AS cms_qty, sum(wms_qty) AS wms_qty,
        sum(waiting_qty) AS waiting_qty, sum(gap_qty) AS gap_qty, min(accuracy) AS score, min(brand_nm) AS brand_nm
    FROM scored_history
    GROUP BY ALL
) USING (branch_cd, snapshot_ts, prod_cd)
