upd AS (SELECT * FROM changes_clean WHERE name IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT coalesce(d.product_id, u.product_id) AS product_id, 'P-' || coalesce(d.product_id, u.product_id) AS product_key,
       CASE WHEN u.product_id IS NOT NULL THEN u.name ELSE d.product_name END AS product_name,
       CASE WHEN u.product_id IS NOT NULL THEN u.description ELSE d.description END AS description,
       CASE WHEN u.product_id IS NOT NULL THEN u.category ELSE d.category END AS category,
       CAST(CASE WHEN u.product_id IS NOT NULL THEN u.price ELSE d.price END AS DECIMAL(18,2)) AS price,
       TIMESTAMP '2023-01-01 00:00:00' AS created_at, u.changed_at AS modified_at, TRUE AS is_active
FROM dim_product d FULL OUTER JOIN upd u ON d.product_id = u.product_id
