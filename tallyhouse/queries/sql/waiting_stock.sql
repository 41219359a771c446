SELECT branch_cd, prod_cd, sum(io_qty) AS waiting_qty, (count(io_qty) > 0)::INTEGER AS has_waiting_qty
FROM waiting_moves
WHERE branch_cd IS NOT NULL AND prod_cd IS NOT NULL
GROUP BY ALL
