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
SELECT feed_id, count(*) AS n_rows,
  (max(CASE WHEN coalesce(title, '') <> '' THEN 1 ELSE 0 END) + max(CASE WHEN coalesce(availability, '') <> '' THEN 1 ELSE 0 END) + max(CASE WHEN coalesce(price, '') <> '' THEN 1 ELSE 0 END) + max(CASE WHEN coalesce(brand, '') <> '' THEN 1 ELSE 0 END) + max(CASE WHEN coalesce(gtin, '') <> '' THEN 1 ELSE 0 END) + max(CASE WHEN coalesce(mpn, '') <> '' THEN 1 ELSE 0 END) + max(CASE WHEN coalesce(condition, '') <> '' THEN 1 ELSE 0 END) + max(CASE WHEN coalesce(language, '') <> '' THEN 1 ELSE 0 END) + max(CASE WHEN coalesce(age_group, '') <> '' THEN 1 ELSE 0 END) + max(CASE WHEN coalesce(product_type, '') <> '' THEN 1 ELSE 0 END) + max(CASE WHEN coalesce(gender, '') <> '' THEN 1 ELSE 0 END) + max(CASE WHEN coalesce(color, '') <> '' THEN 1 ELSE 0 END) + max(CASE WHEN coalesce(google_product_category, '') <> '' THEN 1 ELSE 0 END))::INTEGER AS n_fields_filled,
  count(*) FILTER (WHERE ck = '') AS blank_colour_rows, count(tgt) AS mapped_rows,
  round_even((count(tgt))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100 AS pct_mapped
FROM j GROUP BY feed_id
