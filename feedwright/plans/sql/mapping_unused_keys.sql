WITH m AS (
  SELECT mapping_id, k AS product_colour, arg_min(t, line_no) AS generic_colour, min(line_no) AS line_no
  FROM (SELECT mapping_id, line_no, lower(regexp_replace(coalesce(product_colour, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS k, lower(regexp_replace(coalesce(generic_colour, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS t FROM colour_mappings)
  WHERE k <> '' AND t <> ''
  GROUP BY mapping_id, k
),
mm AS (SELECT merchant_id, min(mapping_id) AS mapping_id FROM merchants GROUP BY merchant_id),
used AS (SELECT DISTINCT mm.mapping_id, lower(regexp_replace(coalesce(o.color, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS k FROM offers o JOIN mm ON o.merchant_id = mm.merchant_id)
SELECT m.mapping_id, m.product_colour, m.generic_colour FROM m ANTI JOIN used ON used.mapping_id = m.mapping_id AND used.k = m.product_colour
