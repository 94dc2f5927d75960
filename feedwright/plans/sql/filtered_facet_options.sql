WITH numbered AS (SELECT row_number() OVER () AS n, * EXCLUDE (line_no, ingested_at) FROM offers),
cells AS (
  SELECT n, feed_id, merchant_id, column_name, coalesce(value, '') AS value
  FROM numbered UNPIVOT INCLUDE NULLS (value FOR column_name IN (id, title, description, link, image_link, availability, price, sale_price, brand, gtin, mpn, condition, language, age_group, product_type, gender, color, google_product_category, size, item_group_id, custom_label_0))
),
failed AS (
  SELECT DISTINCT c.n FROM cells c
  JOIN (SELECT merchant_id, column_name, list(coalesce(value, '')) AS allowed FROM feed_filters GROUP BY ALL) f
    ON f.merchant_id = c.merchant_id AND f.column_name = c.column_name
  WHERE NOT list_contains(f.allowed, c.value)
),
v AS (
  SELECT DISTINCT feed_id, column_name, regexp_replace(coalesce(value, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS value
  FROM cells WHERE n NOT IN (SELECT n FROM failed)
)
SELECT feed_id, column_name, value FROM v WHERE value <> ''
QUALIFY count(*) OVER (PARTITION BY feed_id, column_name) BETWEEN 2 AND 50
