-- The product list, unchanged.
FROM products
