-- uses: snapshot_calendar
WITH days AS (
    SELECT branch_cd, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS calendar_day
    FROM (
        SELECT branch_cd, min(snapshot_ts)::DATE AS first_day, (max(max(snapshot_ts)) OVER ())::DATE AS last_day
        FROM stock_history
        GROUP BY branch_cd
    )
),
arrivals AS (
    SELECT
        branch_cd, snapshot_ts::DATE AS calendar_day, count(DISTINCT snapshot_ts) AS taken,
        count(*) FILTER (arrived_at > snapshot_ts + INTERVAL 30 MINUTE) AS late
    FROM stock_history
    GROUP BY ALL
)
SELECT
    branch_cd, calendar_day, coalesce(taken, 0) AS snapshot_count, coalesce(late, 0) AS late_rows,
    snapshot_ts AS effective_ts, (calendar_day - snapshot_ts::DATE)::INTEGER AS age_days, row_count,
    coalesce(2 * row_count < previous_row_count, false) AS is_short
FROM days LEFT JOIN arrivals USING (branch_cd, calendar_day) JOIN snapshot_calendar USING (branch_cd)
WHERE snapshot_ts::DATE <= calendar_day
QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY branch_cd, calendar_day)
