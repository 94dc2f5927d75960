WITH m AS (
  SELECT mapping_id, k AS product_colour, arg_min(t, line_no) AS generic_colour, min(line_no) AS line_no
  FROM (SELECT mapping_id, line_no, lower(regexp_replace(coalesce(product_colour, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS k, lower(regexp_replace(coalesce(generic_colour, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS t FROM colour_mappings)
  WHERE k <> '' AND t <> ''
  GROUP BY mapping_id, k
),
mm AS (SELECT merchant_id, min(mapping_id) AS mapping_id FROM merchants GROUP BY merchant_id),
j AS (
  SELECT o.*, mm.mapping_id AS mid, lower(regexp_replace(coalesce(o.color, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS ck, m.generic_colour AS tgt
  FROM offers o
  LEFT JOIN mm ON o.merchant_id = mm.merchant_id
  LEFT JOIN m ON m.mapping_id = mm.mapping_id AND m.product_colour = lower(regexp_replace(coalesce(o.color, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'))
)
SELECT feed_id, line_no, merchant_id, id, title, description, link, image_link, availability, price, sale_price, brand, gtin, mpn, condition, language, age_group, product_type, gender, color, google_product_category, size, item_group_id, custom_label_0, tgt AS generic_colour FROM j
