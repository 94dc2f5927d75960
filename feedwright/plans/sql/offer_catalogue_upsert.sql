WITH cand AS (
  SELECT o.*, regexp_replace(o.id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS offer_id, u.uploaded_at FROM offers o LEFT JOIN feed_uploads u ON o.feed_id = u.feed_id
  WHERE regexp_replace(o.id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') IS NOT NULL AND regexp_replace(o.id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') <> ''
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY merchant_id, offer_id ORDER BY uploaded_at DESC, feed_id DESC, line_no DESC) AS rn FROM cand
),
catalogue AS (SELECT * FROM ranked WHERE rn = 1)
SELECT merchant_id, offer_id, feed_id, line_no, uploaded_at, title, description, link, image_link, availability, price, sale_price, brand, gtin, mpn, condition, language, age_group, product_type, gender, color, google_product_category, size, item_group_id, custom_label_0 FROM catalogue
