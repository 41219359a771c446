-- uses: scored_history
WITH pairs AS (
    SELECT
        branch_cd,
        max(snapshot_ts) FILTER (snapshot_ts < TIMESTAMP '2026-01-01') AS later_ts,
        max(snapshot_ts) FILTER (snapshot_ts < TIMESTAMP '2025-12-01') AS previous_ts
    FROM stock_history
    GROUP BY branch_cd
    HAVING later_ts <> previous_ts
),
paired AS (FROM scored_history JOIN pairs USING (branch_cd))
SELECT
    branch_cd, later_ts AS snapshot_ts, previous_ts, prod_cd, t.prod_nm,
    coalesce(y.accuracy, 100) AS accuracy_yesterday,
    coalesce(t.accuracy, 100) AS accuracy_today,
    accuracy_today - accuracy_yesterday AS change,
    coalesce(t.cms_qty, 0) - coalesce(y.cms_qty, 0) AS cms_diff,
    coalesce(t.counted_qty, 0) - coalesce(y.counted_qty, 0) AS physical_diff
FROM (FROM paired WHERE snapshot_ts = later_ts) t
FULL JOIN (FROM paired WHERE snapshot_ts = previous_ts) y USING (branch_cd, later_ts, previous_ts, prod_cd)
WHERE change <> 0 AND cms_diff <> physical_diff
