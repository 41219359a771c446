-- uses: snapshot_comparison
SELECT
    branch_cd,
    rank() OVER (PARTITION BY branch_cd ORDER BY change_abs DESC, prod_cd) AS rank_no,
    if(change > 0, 'increase', 'decrease') AS direction,
    rank() OVER (PARTITION BY branch_cd, change > 0 ORDER BY change_abs DESC, prod_cd) AS direction_rank,
    prod_cd, prod_nm, accuracy_yesterday, accuracy_today, change, change_abs, cms_diff, physical_diff
FROM snapshot_comparison
WHERE is_changed
