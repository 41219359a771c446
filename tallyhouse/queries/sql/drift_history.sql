-- uses: pair_comparisons
SELECT
    branch_cd, snapshot_ts, previous_ts, prod_cd, prod_nm, accuracy_yesterday, accuracy_today, change, change_abs,
    cms_qty_today, cms_diff, physical_today, physical_diff
FROM pair_comparisons
WHERE is_changed
