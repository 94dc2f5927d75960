WITH ff AS (SELECT DISTINCT merchant_id, column_name, value FROM feed_filters WHERE column_name IN ('title', 'availability', 'price', 'brand', 'gtin', 'mpn', 'condition', 'language', 'age_group', 'product_type', 'gender', 'color', 'google_product_category')),
fo AS (SELECT o.*, coalesce(o.title, '') AS _t_title, coalesce(o.availability, '') AS _t_availability, coalesce(o.price, '') AS _t_price, coalesce(o.brand, '') AS _t_brand, coalesce(o.gtin, '') AS _t_gtin, coalesce(o.mpn, '') AS _t_mpn, coalesce(o.condition, '') AS _t_condition, coalesce(o.language, '') AS _t_language, coalesce(o.age_group, '') AS _t_age_group, coalesce(o.product_type, '') AS _t_product_type, coalesce(o.gender, '') AS _t_gender, coalesce(o.color, '') AS _t_color, coalesce(o.google_product_category, '') AS _t_google_product_category FROM offers o),
passed AS (
  SELECT fo.* FROM fo WHERE (NOT EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'title') OR EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'title' AND ff.value = fo._t_title))
    AND (NOT EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'availability') OR EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'availability' AND ff.value = fo._t_availability))
    AND (NOT EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'price') OR EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'price' AND ff.value = fo._t_price))
    AND (NOT EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'brand') OR EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'brand' AND ff.value = fo._t_brand))
    AND (NOT EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'gtin') OR EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'gtin' AND ff.value = fo._t_gtin))
    AND (NOT EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'mpn') OR EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'mpn' AND ff.value = fo._t_mpn))
    AND (NOT EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'condition') OR EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'condition' AND ff.value = fo._t_condition))
    AND (NOT EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'language') OR EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'language' AND ff.value = fo._t_language))
    AND (NOT EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'age_group') OR EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'age_group' AND ff.value = fo._t_age_group))
    AND (NOT EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'product_type') OR EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'product_type' AND ff.value = fo._t_product_type))
    AND (NOT EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'gender') OR EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'gender' AND ff.value = fo._t_gender))
    AND (NOT EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'color') OR EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'color' AND ff.value = fo._t_color))
    AND (NOT EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'google_product_category') OR EXISTS (SELECT 1 FROM ff WHERE ff.merchant_id = fo.merchant_id AND ff.column_name = 'google_product_category' AND ff.value = fo._t_google_product_category))
),
tf AS (SELECT feed_id, line_no, merchant_id, _t_title AS title, _t_availability AS availability, _t_price AS price, _t_brand AS brand, _t_gtin AS gtin, _t_mpn AS mpn, _t_condition AS condition, _t_language AS language, _t_age_group AS age_group, _t_product_type AS product_type, _t_gender AS gender, _t_color AS color, _t_google_product_category AS google_product_category FROM passed),
m AS (
  SELECT mapping_id, k AS product_colour, arg_min(t, line_no) AS generic_colour, min(line_no) AS line_no
  FROM (SELECT mapping_id, line_no, lower(regexp_replace(coalesce(product_colour, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS k, lower(regexp_replace(coalesce(generic_colour, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS t FROM colour_mappings)
  WHERE k <> '' AND t <> ''
  GROUP BY mapping_id, k
),
mm AS (SELECT merchant_id, min(mapping_id) AS mapping_id FROM merchants GROUP BY merchant_id),
jt AS (
  SELECT tf.feed_id, lower(regexp_replace(coalesce(tf.color, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS ck, m.generic_colour AS tgt FROM tf
  LEFT JOIN mm ON tf.merchant_id = mm.merchant_id
  LEFT JOIN m ON m.mapping_id = mm.mapping_id AND m.product_colour = lower(regexp_replace(coalesce(tf.color, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'))
)
SELECT feed_id, ck AS unmapped_colour, count(*) AS product_count FROM jt WHERE tgt IS NULL AND ck <> '' GROUP BY feed_id, ck
