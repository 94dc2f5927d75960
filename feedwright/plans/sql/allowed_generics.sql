WITH m AS (
  SELECT mapping_id, k AS product_colour, arg_min(t, line_no) AS generic_colour, min(line_no) AS line_no
  FROM (SELECT mapping_id, line_no, lower(regexp_replace(coalesce(product_colour, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS k, lower(regexp_replace(coalesce(generic_colour, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS t FROM colour_mappings)
  WHERE k <> '' AND t <> ''
  GROUP BY mapping_id, k
)
SELECT DISTINCT mapping_id, generic_colour FROM m
