SELECT comp_cd, branch_cd, prod_cd, sum(stock_qty) AS book_qty
FROM ledger_stock JOIN branch_warehouse USING (whouse_cd)
WHERE trbl_yn = 0 AND whouse_nm NOT ILIKE 'TROUBLE%'
    AND comp_cd IS NOT NULL AND branch_cd IS NOT NULL AND prod_cd IS NOT NULL
GROUP BY ALL
