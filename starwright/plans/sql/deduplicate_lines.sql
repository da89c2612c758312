SELECT min(id) AS id, invoice_id, product_id, quantity, unit_price FROM invoice_lines
GROUP BY invoice_id, product_id, quantity, unit_price
