-- uses: scored_history, snapshot_pairs
WITH today AS (
    SELECT p.*, prod_cd, h AS t FROM snapshot_pairs p JOIN scored_history h USING (branch_cd, snapshot_ts)
),
yesterday AS (
    SELECT p.*, prod_cd, h AS y
    FROM snapshot_pairs p JOIN scored_history h ON h.branch_cd = p.branch_cd AND h.snapshot_ts = p.previous_ts
)
SELECT
    branch_cd, snapshot_ts, previous_ts, prod_cd, t.prod_nm AS prod_nm, y.prod_nm AS prod_nm_yesterday,
    coalesce(y.cms_qty, 0) AS cms_qty_yesterday, coalesce(t.cms_qty, 0) AS cms_qty_today,
    coalesce(y.wms_qty, 0) AS wms_qty_yesterday, coalesce(t.wms_qty, 0) AS wms_qty_today,
    coalesce(y.waiting_qty, 0) AS waiting_qty_yesterday, coalesce(t.waiting_qty, 0) AS waiting_qty_today,
    coalesce(y.accuracy, 100) AS accuracy_yesterday, coalesce(t.accuracy, 100) AS accuracy_today,
    coalesce(y.counted_qty, 0) AS physical_yesterday, coalesce(t.counted_qty, 0) AS physical_today,
    accuracy_today - accuracy_yesterday AS change,
    abs(change) AS change_abs,
    cms_qty_today - cms_qty_yesterday AS cms_diff,
    physical_today - physical_yesterday AS physical_diff,
    change <> 0 AND cms_diff <> physical_diff AS is_changed,
    y.prod_cd IS NULL AS is_new, t.prod_cd IS NULL AS is_removed, is_latest
FROM today FULL JOIN yesterday USING (branch_cd, snapshot_ts, previous_ts, is_latest, prod_cd)
