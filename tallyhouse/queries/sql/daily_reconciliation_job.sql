-- uses: scored_position, scored_history
WITH pairs AS (
    SELECT branch_cd, TIMESTAMP '2026-01-10 08:00:00' AS run_ts, max(snapshot_ts) AS previous_ts
    FROM stock_history
    WHERE snapshot_ts < run_ts AND branch_cd IN (SELECT branch_cd FROM scored_position)
    GROUP BY branch_cd
),
earlier AS (SELECT h.* FROM scored_history h JOIN pairs USING (branch_cd) WHERE snapshot_ts = previous_ts),
compared AS (
    SELECT
        branch_cd,
        coalesce(t.accuracy, 100) - coalesce(y.accuracy, 100) AS change,
        change <> 0 AND coalesce(t.cms_qty, 0) - coalesce(y.cms_qty, 0)
            <> coalesce(t.wms_qty, 0) + coalesce(t.waiting_qty, 0) - coalesce(y.counted_qty, 0) AS is_changed
    FROM scored_position t FULL JOIN earlier y USING (branch_cd, prod_cd)
)
SELECT
    branch_cd, run_ts AS snapshot_ts, previous_ts,
    count(*) AS total,
    count(*) FILTER (is_changed) AS changed,
    count(*) FILTER (is_changed AND change > 0) AS increased,
    count(*) FILTER (is_changed AND change < 0) AS decreased,
    changed / total * 100 AS changed_pct,
    coalesce(avg(abs(change)) FILTER (is_changed), 0) AS avg_change,
    coalesce(max(abs(change)) FILTER (is_changed), 0) AS max_change,
    coalesce(min(abs(change)) FILTER (is_changed), 0) AS min_change
FROM compared JOIN pairs USING (branch_cd)
GROUP BY branch_cd, run_ts, previous_ts
