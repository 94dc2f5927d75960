SELECT feed_id, line_no, count(*) AS copies FROM offers GROUP BY feed_id, line_no, merchant_id, id, title, description, link, image_link, availability, price, sale_price, brand, gtin, mpn, condition, language, age_group, product_type, gender, color, google_product_category, size, item_group_id, custom_label_0, ingested_at HAVING count(*) >= 2
