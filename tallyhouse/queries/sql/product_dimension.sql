SELECT p.prod_cd, n.prod_nm, b.brand_nm, p.use_yn AS prod_use_yn
FROM product_master p, product_lang n, brand_lang b
WHERE n.prod_cd = p.prod_cd AND b.brand_cd = p.brand_cd AND n.lang_cd = 'KOR' AND b.lang_cd = 'KOR'
