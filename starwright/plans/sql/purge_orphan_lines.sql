SELECT DISTINCT * FROM invoice_lines WHERE product_id IS NULL OR product_id IN (SELECT id FROM products)
