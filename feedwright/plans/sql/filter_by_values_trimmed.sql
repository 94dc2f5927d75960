WITH f AS (SELECT DISTINCT merchant_id, column_name, regexp_replace(coalesce(value, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS v FROM feed_filters)
SELECT o.feed_id, o.line_no, o.merchant_id, o.id, o.title, o.description, o.link, o.image_link, o.availability, o.price, o.sale_price, o.brand, o.gtin, o.mpn, o.condition, o.language, o.age_group, o.product_type, o.gender, o.color, o.google_product_category, o.size, o.item_group_id, o.custom_label_0
FROM offers o
WHERE (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'id') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'id' AND f.v = regexp_replace(coalesce(o.id, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'title') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'title' AND f.v = regexp_replace(coalesce(o.title, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'description') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'description' AND f.v = regexp_replace(coalesce(o.description, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'link') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'link' AND f.v = regexp_replace(coalesce(o.link, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'image_link') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'image_link' AND f.v = regexp_replace(coalesce(o.image_link, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'availability') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'availability' AND f.v = regexp_replace(coalesce(o.availability, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'price') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'price' AND f.v = regexp_replace(coalesce(o.price, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'sale_price') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'sale_price' AND f.v = regexp_replace(coalesce(o.sale_price, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'brand') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'brand' AND f.v = regexp_replace(coalesce(o.brand, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'gtin') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'gtin' AND f.v = regexp_replace(coalesce(o.gtin, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'mpn') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'mpn' AND f.v = regexp_replace(coalesce(o.mpn, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'condition') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'condition' AND f.v = regexp_replace(coalesce(o.condition, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'language') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'language' AND f.v = regexp_replace(coalesce(o.language, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'age_group') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'age_group' AND f.v = regexp_replace(coalesce(o.age_group, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'product_type') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'product_type' AND f.v = regexp_replace(coalesce(o.product_type, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'gender') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'gender' AND f.v = regexp_replace(coalesce(o.gender, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'color') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'color' AND f.v = regexp_replace(coalesce(o.color, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'google_product_category') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'google_product_category' AND f.v = regexp_replace(coalesce(o.google_product_category, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'size') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'size' AND f.v = regexp_replace(coalesce(o.size, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'item_group_id') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'item_group_id' AND f.v = regexp_replace(coalesce(o.item_group_id, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
  AND (NOT EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'custom_label_0') OR EXISTS (SELECT 1 FROM f WHERE f.merchant_id = o.merchant_id AND f.column_name = 'custom_label_0' AND f.v = regexp_replace(coalesce(o.custom_label_0, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')))
