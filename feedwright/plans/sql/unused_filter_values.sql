WITH f AS (SELECT DISTINCT merchant_id, column_name, value FROM feed_filters)
SELECT f.merchant_id, f.column_name, f.value FROM f WHERE NOT EXISTS (
  SELECT 1 FROM offers o WHERE o.merchant_id = f.merchant_id AND (
    (f.column_name = 'id' AND coalesce(o.id, '') = f.value)
    OR (f.column_name = 'title' AND coalesce(o.title, '') = f.value)
    OR (f.column_name = 'description' AND coalesce(o.description, '') = f.value)
    OR (f.column_name = 'link' AND coalesce(o.link, '') = f.value)
    OR (f.column_name = 'image_link' AND coalesce(o.image_link, '') = f.value)
    OR (f.column_name = 'availability' AND coalesce(o.availability, '') = f.value)
    OR (f.column_name = 'price' AND coalesce(o.price, '') = f.value)
    OR (f.column_name = 'sale_price' AND coalesce(o.sale_price, '') = f.value)
    OR (f.column_name = 'brand' AND coalesce(o.brand, '') = f.value)
    OR (f.column_name = 'gtin' AND coalesce(o.gtin, '') = f.value)
    OR (f.column_name = 'mpn' AND coalesce(o.mpn, '') = f.value)
    OR (f.column_name = 'condition' AND coalesce(o.condition, '') = f.value)
    OR (f.column_name = 'language' AND coalesce(o.language, '') = f.value)
    OR (f.column_name = 'age_group' AND coalesce(o.age_group, '') = f.value)
    OR (f.column_name = 'product_type' AND coalesce(o.product_type, '') = f.value)
    OR (f.column_name = 'gender' AND coalesce(o.gender, '') = f.value)
    OR (f.column_name = 'color' AND coalesce(o.color, '') = f.value)
    OR (f.column_name = 'google_product_category' AND coalesce(o.google_product_category, '') = f.value)
    OR (f.column_name = 'size' AND coalesce(o.size, '') = f.value)
    OR (f.column_name = 'item_group_id' AND coalesce(o.item_group_id, '') = f.value)
    OR (f.column_name = 'custom_label_0' AND coalesce(o.custom_label_0, '') = f.value)))
