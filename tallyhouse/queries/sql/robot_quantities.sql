SELECT prod_cd, coalesce(f.in_qty - f.out_qty, 0) AS agv1_qty, coalesce(b.base_qty, 0) AS agv4_qty
FROM (FROM robot_stock WHERE feed_cd = 'BALANCE' AND prod_cd IS NOT NULL) b
FULL JOIN (FROM robot_stock WHERE feed_cd = 'FLOW' AND prod_cd IS NOT NULL) f USING (prod_cd)
