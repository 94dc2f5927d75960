SELECT feed_id, line_no, merchant_id, id, title, description, link, image_link, availability, price,
  sale_price, brand, gtin, mpn, condition, language, age_group, product_type, gender, color,
  google_product_category, size, item_group_id, custom_label_0
FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY line_no) AS rn FROM offers
)
WHERE rn <= 200
