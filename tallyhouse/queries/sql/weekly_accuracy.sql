-- uses: scored_history
SELECT
    branch_cd, date_trunc('week', snapshot_ts)::DATE AS week_start, brand_nm, count(*) AS row_count,
    count(*) FILTER (accuracy < 100) AS mismatch_count, avg(accuracy) AS mean_accuracy, min(accuracy) AS min_accuracy
FROM scored_history
GROUP BY ALL
