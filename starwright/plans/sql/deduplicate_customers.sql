ranked AS (SELECT *, row_number() OVER (PARTITION BY lower(email) ORDER BY id) AS rn FROM customers
           WHERE email IS NOT NULL AND email <> '')
SELECT id, name, email, phone, address, city, postal_code FROM ranked WHERE rn = 1
UNION ALL
SELECT * FROM customers WHERE email IS NULL OR email = ''
