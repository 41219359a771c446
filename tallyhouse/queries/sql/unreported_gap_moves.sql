-- uses: pair_comparisons
SELECT
    branch_cd, snapshot_ts, prod_cd, accuracy_today AS accuracy,
    physical_yesterday - cms_qty_yesterday AS gap_yesterday, physical_today - cms_qty_today AS gap_today,
    abs(gap_today) > abs(gap_yesterday) AS widened
FROM pair_comparisons
WHERE change = 0 AND cms_diff <> physical_diff
