SELECT site_cd, if(site_cd = 'HOME', 0, t.branch_cd) AS branch_cd, loc_barcode, prod_cd, qty
FROM location_detail JOIN location_type t USING (site_cd, loc_barcode)
WHERE prod_cd IS NOT NULL
    AND (site_cd = 'HOME' AND loc_barcode <> '999000000000' OR site_cd = 'OVERSEAS' AND t.branch_cd IS NOT NULL)
