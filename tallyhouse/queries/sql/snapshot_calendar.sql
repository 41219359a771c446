SELECT
    branch_cd, snapshot_ts,
    row_number() OVER in_time AS snapshot_no,
    lag(snapshot_ts) OVER in_time AS previous_ts,
    lead(snapshot_ts) OVER in_time AS next_ts,
    count(*) AS row_count,
    lag(count(*)) OVER in_time AS previous_row_count
FROM stock_history
GROUP BY branch_cd, snapshot_ts
WINDOW in_time AS (PARTITION BY branch_cd ORDER BY snapshot_ts)
