-- Regulated flag by product type and disagreement with the stored flag.
SELECT product_id, product_type, requires_ffl,
       coalesce(product_type IN ('handgun', 'rifle'), false) AS is_regulated,
       coalesce(requires_ffl <> coalesce(product_type IN ('handgun', 'rifle'), false), false) AS ffl_mismatch
FROM shop_products
