-- uses: scored_history
WITH snapshots AS (
    SELECT
        branch_cd, snapshot_ts, count(*) AS row_count, count(*) FILTER (accuracy = 100) AS exact_count,
        avg(accuracy) AS mean_accuracy,
        coalesce(sum(cms_qty - physical_qty) FILTER (cms_qty > physical_qty), 0) AS shortage_qty,
        coalesce(sum(physical_qty - cms_qty) FILTER (physical_qty > cms_qty), 0) AS surplus_qty
    FROM scored_history
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(w.mean_accuracy * w.row_count) / sum(w.row_count) FROM snapshots w
    WHERE w.branch_cd = s.branch_cd
            AND w.snapshot_ts > s.snapshot_ts - INTERVAL 7 DAY AND w.snapshot_ts <= s.snapshot_ts
) AS week_accuracy
FROM snapshots s
