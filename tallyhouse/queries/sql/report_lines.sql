-- uses: drift_history
SELECT branch_cd, snapshot_ts, direction, rank_no, prod_cd, printf(
    '| %d | **[%s](https://stock.example/item?code=%s)** | %.1f%% | %.1f%% | %+.1f%% | %.0f | %+.0f | %.0f | %+.0f |',
    rank_no, prod_cd, prod_cd, accuracy_yesterday, accuracy_today, change,
    cms_qty_today, cms_diff, physical_today, physical_diff
) AS line
FROM (
    SELECT *, if(change > 0, 'increase', 'decrease') AS direction, row_number() OVER (
        PARTITION BY branch_cd, snapshot_ts, change > 0
        ORDER BY change_abs DESC, prod_cd, accuracy_today, cms_qty_today, cms_diff, physical_today, physical_diff
    ) AS rank_no
    FROM drift_history
)
