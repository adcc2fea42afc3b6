-- One row per product.
FROM ${stg_products}
