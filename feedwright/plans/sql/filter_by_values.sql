WITH f AS (SELECT DISTINCT merchant_id, column_name, coalesce(value, '') AS v FROM feed_filters)
SELECT o.feed_id, o.line_no, o.merchant_id, o.id, o.title, o.description, o.link, o.image_link, o.availability, o.price, o.sale_price, o.brand, o.gtin, o.mpn, o.condition, o.language, o.age_group, o.product_type, o.gender, o.color, o.google_product_category, o.size, o.item_group_id, o.custom_label_0
FROM offers o
WHERE (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'id') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'id' AND f.v = coalesce(o.id, '')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'title') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'title' AND f.v = coalesce(o.title, '')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'description') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'description' AND f.v = coalesce(o.description, '')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'link') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'link' AND f.v = coalesce(o.link, '')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'image_link') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'image_link' AND f.v = coalesce(o.image_link, '')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'availability') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'availability' AND f.v = coalesce(o.availability, '')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'price') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'price' AND f.v = coalesce(o.price, '')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'sale_price') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'sale_price' AND f.v = coalesce(o.sale_price, '')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'brand') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'brand' AND f.v = coalesce(o.brand, '')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'gtin') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'gtin' AND f.v = coalesce(o.gtin, '')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'mpn') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'mpn' AND f.v = coalesce(o.mpn, '')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'condition') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'condition' AND f.v = coalesce(o.condition, '')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'language') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'language' AND f.v = coalesce(o.language, '')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'age_group') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'age_group' AND f.v = coalesce(o.age_group, '')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'product_type') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'product_type' AND f.v = coalesce(o.product_type, '')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'gender') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'gender' AND f.v = coalesce(o.gender, '')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'color') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'color' AND f.v = coalesce(o.color, '')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'google_product_category') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'google_product_category' AND f.v = coalesce(o.google_product_category, '')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'size') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'size' AND f.v = coalesce(o.size, '')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'item_group_id') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'item_group_id' AND f.v = coalesce(o.item_group_id, '')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'custom_label_0') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'custom_label_0' AND f.v = coalesce(o.custom_label_0, '')))
