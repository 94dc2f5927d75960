WITH gtin_last AS (
  SELECT feed_id, regexp_replace(id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS offer_id, arg_max(gtin, line_no) AS value FROM feed_supplements
  WHERE regexp_replace(gtin, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') <> '' AND regexp_replace(id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') <> '' GROUP BY ALL
),
price_last AS (
  SELECT feed_id, regexp_replace(id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS offer_id, arg_max(price, line_no) AS value FROM feed_supplements
  WHERE regexp_replace(price, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') <> '' AND regexp_replace(id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') <> '' GROUP BY ALL
),
sale_price_last AS (
  SELECT feed_id, regexp_replace(id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS offer_id, arg_max(sale_price, line_no) AS value FROM feed_supplements
  WHERE regexp_replace(sale_price, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') <> '' AND regexp_replace(id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') <> '' GROUP BY ALL
)
SELECT o.feed_id, o.line_no, o.merchant_id, o.id, o.title, o.description, o.link, o.image_link, o.availability, CASE WHEN coalesce(regexp_replace(o.price, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '') = '' THEN coalesce(price_last.value, o.price) ELSE o.price END AS price, CASE WHEN coalesce(regexp_replace(o.sale_price, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '') = '' THEN coalesce(sale_price_last.value, o.sale_price) ELSE o.sale_price END AS sale_price, o.brand, CASE WHEN coalesce(regexp_replace(o.gtin, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '') = '' THEN coalesce(gtin_last.value, o.gtin) ELSE o.gtin END AS gtin, o.mpn, o.condition, o.language, o.age_group, o.product_type, o.gender, o.color, o.google_product_category, o.size, o.item_group_id, o.custom_label_0
FROM offers o
LEFT JOIN gtin_last ON gtin_last.feed_id = o.feed_id AND gtin_last.offer_id = regexp_replace(o.id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
LEFT JOIN price_last ON price_last.feed_id = o.feed_id AND price_last.offer_id = regexp_replace(o.id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
LEFT JOIN sale_price_last ON sale_price_last.feed_id = o.feed_id AND sale_price_last.offer_id = regexp_replace(o.id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
