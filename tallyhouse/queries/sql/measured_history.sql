-- uses: scored_history
-- A snapshot without any warehouse stock has not measured it.
SELECT *, wms_qty IS NOT NULL AND bool_or(wms_qty <> 0) OVER (PARTITION BY branch_cd, snapshot_ts) AS is_measured
FROM scored_history
