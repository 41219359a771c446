-- uses: snapshot_calendar
SELECT
    branch_cd, snapshot_ts, previous_ts, date_sub('minute', previous_ts, snapshot_ts) AS minutes_between,
    row_count, previous_row_count, next_ts IS NULL AS is_latest
FROM snapshot_calendar
WHERE previous_ts IS NOT NULL
