-- uses: scored_history, drift_history
WITH arrivals AS (
    SELECT branch_cd, snapshot_ts, snapshot_ts + INTERVAL 30 MINUTE AS due_ts, min(arrived_at) AS first_arrival
    FROM stock_history
    GROUP BY branch_cd, snapshot_ts
),
pairs AS (
    SELECT t.branch_cd, t.snapshot_ts, t.due_ts, max(y.snapshot_ts) AS previous_ts
    FROM arrivals t JOIN arrivals y ON y.branch_cd = t.branch_cd AND y.snapshot_ts < t.snapshot_ts
    WHERE greatest(t.first_arrival, y.first_arrival) <= t.due_ts
    GROUP BY ALL
),
today AS (
    SELECT branch_cd, snapshot_ts, prod_cd, h AS t
    FROM pairs JOIN scored_history h USING (branch_cd, snapshot_ts)
    WHERE arrived_at <= due_ts
),
yesterday AS (
    SELECT p.branch_cd, p.snapshot_ts, prod_cd, h AS y
    FROM pairs p JOIN scored_history h ON h.branch_cd = p.branch_cd AND h.snapshot_ts = p.previous_ts
    WHERE arrived_at <= due_ts
),
reported AS (
    SELECT branch_cd, snapshot_ts, prod_cd, min(coalesce(t.accuracy, 100) - coalesce(y.accuracy, 100)) AS reported_change
    FROM today FULL JOIN yesterday USING (branch_cd, snapshot_ts, prod_cd)
    WHERE coalesce(t.accuracy, 100) <> coalesce(y.accuracy, 100)
        AND coalesce(t.cms_qty, 0) - coalesce(y.cms_qty, 0) <> coalesce(t.counted_qty, 0) - coalesce(y.counted_qty, 0)
    GROUP BY ALL
),
settled AS (
    SELECT branch_cd, snapshot_ts, prod_cd, min(change) AS final_change FROM drift_history GROUP BY ALL
)
SELECT
    branch_cd, snapshot_ts, prod_cd,
    CASE WHEN reported_change IS NULL THEN 'missed' WHEN final_change IS NULL THEN 'withdrawn' ELSE 'revised' END
        AS correction,
    reported_change, final_change
FROM reported FULL JOIN settled USING (branch_cd, snapshot_ts, prod_cd)
WHERE reported_change IS DISTINCT FROM final_change
