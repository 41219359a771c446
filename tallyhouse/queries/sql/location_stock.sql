-- uses: located_lots
SELECT site_cd, branch_cd, prod_cd, sum(qty) AS loc_qty FROM located_lots GROUP BY ALL
