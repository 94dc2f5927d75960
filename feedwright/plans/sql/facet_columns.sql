WITH cells AS (
  SELECT feed_id, 'id' AS column_name, coalesce(id, '') AS value FROM offers
  UNION ALL SELECT feed_id, 'title' AS column_name, coalesce(title, '') AS value FROM offers
  UNION ALL SELECT feed_id, 'description' AS column_name, coalesce(description, '') AS value FROM offers
  UNION ALL SELECT feed_id, 'link' AS column_name, coalesce(link, '') AS value FROM offers
  UNION ALL SELECT feed_id, 'image_link' AS column_name, coalesce(image_link, '') AS value FROM offers
  UNION ALL SELECT feed_id, 'availability' AS column_name, coalesce(availability, '') AS value FROM offers
  UNION ALL SELECT feed_id, 'price' AS column_name, coalesce(price, '') AS value FROM offers
  UNION ALL SELECT feed_id, 'sale_price' AS column_name, coalesce(sale_price, '') AS value FROM offers
  UNION ALL SELECT feed_id, 'brand' AS column_name, coalesce(brand, '') AS value FROM offers
  UNION ALL SELECT feed_id, 'gtin' AS column_name, coalesce(gtin, '') AS value FROM offers
  UNION ALL SELECT feed_id, 'mpn' AS column_name, coalesce(mpn, '') AS value FROM offers
  UNION ALL SELECT feed_id, 'condition' AS column_name, coalesce(condition, '') AS value FROM offers
  UNION ALL SELECT feed_id, 'language' AS column_name, coalesce(language, '') AS value FROM offers
  UNION ALL SELECT feed_id, 'age_group' AS column_name, coalesce(age_group, '') AS value FROM offers
  UNION ALL SELECT feed_id, 'product_type' AS column_name, coalesce(product_type, '') AS value FROM offers
  UNION ALL SELECT feed_id, 'gender' AS column_name, coalesce(gender, '') AS value FROM offers
  UNION ALL SELECT feed_id, 'color' AS column_name, coalesce(color, '') AS value FROM offers
  UNION ALL SELECT feed_id, 'google_product_category' AS column_name, coalesce(google_product_category, '') AS value FROM offers
  UNION ALL SELECT feed_id, 'size' AS column_name, coalesce(size, '') AS value FROM offers
  UNION ALL SELECT feed_id, 'item_group_id' AS column_name, coalesce(item_group_id, '') AS value FROM offers
  UNION ALL SELECT feed_id, 'custom_label_0' AS column_name, coalesce(custom_label_0, '') AS value FROM offers
),
v AS (SELECT DISTINCT feed_id, column_name, regexp_replace(value, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS value FROM cells)
SELECT feed_id, column_name, count(*) AS n_values FROM v WHERE value <> '' GROUP BY feed_id, column_name HAVING count(*) BETWEEN 2 AND 50
