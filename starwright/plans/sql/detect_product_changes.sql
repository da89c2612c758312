snap AS (SELECT * FROM changes_clean QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1),
tagged AS (
  SELECT s.*, CASE WHEN d.product_id IS NULL THEN 'NUEVO'
                   WHEN (s.name IS NOT NULL AND d.product_name IS NOT NULL AND lower(rtrim(nfc_normalize(s.name))) <> lower(rtrim(nfc_normalize(d.product_name))))
                     OR (s.description IS NOT NULL AND d.description IS NOT NULL AND lower(rtrim(nfc_normalize(s.description))) <> lower(rtrim(nfc_normalize(d.description))))
                     OR (s.category IS NOT NULL AND d.category IS NOT NULL AND lower(rtrim(nfc_normalize(s.category))) <> lower(rtrim(nfc_normalize(d.category))))
                     OR (s.price IS NOT NULL AND d.price IS NOT NULL AND s.price <> d.price) THEN 'ACTUALIZADO' END AS change_type
  FROM snap s LEFT JOIN dim_product d USING (product_id))
SELECT product_id, 'P-' || product_id AS product_key, change_type, name AS product_name, description, category, price
FROM tagged WHERE change_type IS NOT NULL
