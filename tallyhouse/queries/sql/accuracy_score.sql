-- uses: scored_history
SELECT branch_cd, snapshot_ts, prod_cd, cms_qty, physical_qty, accuracy, analysis_accuracy FROM scored_history
