-- uses: monthly_stock_statement, scored_history
WITH ranked AS (
    SELECT
        *, row_number() OVER by_outflow AS rank_no, sum(outflow_qty) OVER by_outflow - outflow_qty AS held_before,
        sum(outflow_qty) OVER (PARTITION BY branch_cd) AS total
    FROM (SELECT branch_cd, prod_cd, sum(out_qty) AS outflow_qty FROM monthly_stock_statement GROUP BY ALL)
    WINDOW by_outflow AS (PARTITION BY branch_cd ORDER BY outflow_qty DESC, prod_cd)
)
SELECT branch_cd, prod_cd, outflow_qty, rank_no, CASE
    WHEN outflow_qty = 0 THEN 'C' WHEN held_before * 5 < total * 4 THEN 'A' WHEN held_before * 20 < total * 19 THEN 'B'
    ELSE 'C' END AS abc_class, mean_accuracy
FROM ranked
JOIN (
    SELECT branch_cd, prod_cd, avg(accuracy) AS mean_accuracy FROM scored_history GROUP BY ALL
) USING (branch_cd, prod_cd)
