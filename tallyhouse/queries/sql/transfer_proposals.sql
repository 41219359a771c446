-- uses: measured_history
WITH gaps AS (
    SELECT comp_cd, branch_cd, snapshot_ts, prod_cd, sign(sum(gap_qty)) AS side, abs(sum(gap_qty)) AS size
    FROM (
        FROM (FROM measured_history QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY branch_cd))
        QUALIFY snapshot_ts >= max(snapshot_ts) OVER (PARTITION BY comp_cd) - INTERVAL 7 DAY
    )
    GROUP BY comp_cd, branch_cd, snapshot_ts, prod_cd
    HAVING bool_and(is_measured)
),
stretches AS (
    SELECT *, sum(size) OVER (PARTITION BY comp_cd, prod_cd, side ORDER BY size DESC, branch_cd) AS ends_at FROM gaps
)
SELECT
    comp_cd, prod_cd, s.branch_cd AS from_branch, o.branch_cd AS to_branch,
    least(s.ends_at, o.ends_at) - greatest(s.ends_at - s.size, o.ends_at - o.size) AS transfer_qty,
    s.snapshot_ts AS from_snapshot_ts, o.snapshot_ts AS to_snapshot_ts
FROM stretches s JOIN stretches o USING (comp_cd, prod_cd)
WHERE s.side = -1 AND o.side = 1 AND transfer_qty > 0
