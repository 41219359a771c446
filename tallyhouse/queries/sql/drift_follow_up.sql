-- uses: drift_history, product_grid
WITH scores AS (
    SELECT
        branch_cd, snapshot_ts, prod_cd, next_ts,
        lag(coalesce(score, 100)) OVER in_time AS accuracy_before,
        coalesce(score, 100) AS accuracy_reported,
        lead(coalesce(score, 100)) OVER in_time AS accuracy_next,
        lead(is_present) OVER in_time AS stays
    FROM product_grid
    WINDOW in_time AS (PARTITION BY branch_cd, prod_cd ORDER BY snapshot_ts)
)
SELECT * EXCLUDE (stays), CASE
    WHEN next_ts IS NULL THEN 'pending' WHEN NOT stays THEN 'removed'
    WHEN accuracy_next >= accuracy_before THEN 'recovered' WHEN accuracy_next > accuracy_reported THEN 'improved'
    WHEN accuracy_next < accuracy_reported THEN 'worse' ELSE 'unchanged' END AS outcome
FROM scores SEMI JOIN (FROM drift_history WHERE change < 0) USING (branch_cd, snapshot_ts, prod_cd)
