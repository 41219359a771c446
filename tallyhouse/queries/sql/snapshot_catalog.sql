WITH named AS (
    SELECT
        file_path, modified_at, string_split(file_path, '/') AS segments, segments[-1] AS name,
        regexp_extract(name, 'Stock_?(\d{4}-\d{2}-\d{2}_\d{4})', 1) AS stamp,
        if(
            stamp <> '',
            try_strptime(stamp, '%Y-%m-%d_%H%M'),
            try_strptime(regexp_extract(name, 'Stock_?(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d')
        ) AS named_ts
    FROM snapshot_files
    WHERE name LIKE 'Stock%.csv'
)
SELECT
    file_path, segments[1] AS depot, trim(coalesce(array_to_string(segments[2:-2], '/'), ''), '/') AS folder,
    CASE WHEN named_ts IS NULL THEN 'modified' WHEN stamp = '' THEN 'date_only' ELSE 'name' END AS time_source,
    coalesce(named_ts, date_trunc('minute', modified_at)) AS snapshot_ts,
    strftime(snapshot_ts, '%Y-%m-%d ')
        || if(time_source = 'date_only', '(시간 미상)', strftime(snapshot_ts, '%H:%M')) AS label,
    strftime(snapshot_ts, '%Y-%m') AS snapshot_month,
    strftime(snapshot_ts - INTERVAL 1 MONTH, '%Y-%m') AS previous_month
FROM named
