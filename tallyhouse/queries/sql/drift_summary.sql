-- uses: pair_comparisons
SELECT
    branch_cd, snapshot_ts, previous_ts,
    count(*) AS total,
    count(*) FILTER (is_changed) AS changed,
    count(*) FILTER (is_changed AND change > 0) AS increased,
    count(*) FILTER (is_changed AND change < 0) AS decreased,
    changed / total * 100 AS changed_pct,
    coalesce(avg(change_abs) FILTER (is_changed), 0) AS avg_change,
    coalesce(max(change_abs) FILTER (is_changed), 0) AS max_change,
    coalesce(min(change_abs) FILTER (is_changed), 0) AS min_change
FROM pair_comparisons
GROUP BY branch_cd, snapshot_ts, previous_ts
