-- uses: drift_history
SELECT
    branch_cd,
    (row_number() OVER (PARTITION BY branch_cd ORDER BY drift_count DESC, decrease_count DESC, prod_cd))::INT
        AS rank_no,
    * EXCLUDE (branch_cd)
FROM (
    SELECT
        branch_cd, prod_cd, count(DISTINCT snapshot_ts) AS drift_count,
        count(DISTINCT snapshot_ts) FILTER (change < 0) AS decrease_count,
        max(change_abs) AS max_change, max(snapshot_ts) AS last_drift_ts
    FROM drift_history
    GROUP BY ALL
)
QUALIFY rank_no <= 20
