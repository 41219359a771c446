-- uses: pair_comparisons
SELECT
    branch_cd,
    strftime(snapshot_ts, '%Y-%m') AS snapshot_month,
    CASE
        WHEN is_new THEN 'new' WHEN is_removed THEN 'removed' WHEN physical_diff = 0 THEN 'book'
        WHEN cms_diff <> 0 THEN 'both' WHEN wms_qty_today = wms_qty_yesterday THEN 'waiting' ELSE 'warehouse'
    END AS moved_side,
    count(*) FILTER (change > 0) AS increased, count(*) FILTER (change < 0) AS decreased,
    avg(change_abs) AS avg_change, sum(physical_diff - cms_diff) AS net_gap_move
FROM pair_comparisons
WHERE is_changed
GROUP BY ALL
