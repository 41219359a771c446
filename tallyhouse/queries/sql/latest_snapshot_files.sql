-- uses: snapshot_catalog
SELECT
    depot, (row_number() OVER (PARTITION BY depot ORDER BY snapshot_ts DESC, file_path))::INTEGER AS recency,
    file_path, snapshot_ts, label
FROM snapshot_catalog
WHERE folder IN ('2026-01', '2025-12')
    OR folder = '' AND depot NOT IN (SELECT depot FROM snapshot_catalog WHERE folder IN ('2026-01', '2025-12'))
QUALIFY recency <= 2
