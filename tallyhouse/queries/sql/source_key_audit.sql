WITH keyed(table_name, key_1, key_2, whole_row) AS (
    SELECT 'product_master', prod_cd, '', [brand_cd, use_yn] FROM product_master
    UNION ALL SELECT 'product_lang', prod_cd, lang_cd, [prod_nm] FROM product_lang
    UNION ALL SELECT 'brand_lang', brand_cd, lang_cd, [brand_nm] FROM brand_lang
    UNION ALL SELECT 'branch_warehouse', whouse_cd, branch_cd::VARCHAR, [whouse_nm, comp_cd] FROM branch_warehouse
    UNION ALL SELECT 'location_type', loc_barcode, site_cd, [branch_cd]::VARCHAR[] FROM location_type
    UNION ALL SELECT 'robot_stock', prod_cd, feed_cd, [base_qty, in_qty, out_qty]::VARCHAR[] FROM robot_stock
)
SELECT table_name, key_1, key_2, count(*) AS row_count, count(DISTINCT whole_row) AS version_count
FROM keyed
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
