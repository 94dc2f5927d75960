WITH m AS (
  SELECT mapping_id, k AS product_colour, arg_min(t, line_no) AS generic_colour, min(line_no) AS line_no
  FROM (SELECT mapping_id, line_no, lower(regexp_replace(coalesce(product_colour, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS k, lower(regexp_replace(coalesce(generic_colour, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS t FROM colour_mappings)
  WHERE k <> '' AND t <> ''
  GROUP BY mapping_id, k
),
e AS (
  SELECT mapping_id, k, arg_min(t, edit_id) AS t
  FROM (SELECT mapping_id, edit_id, lower(regexp_replace(coalesce(product_colour, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS k, lower(regexp_replace(coalesce(generic_colour, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS t FROM colour_edits)
  WHERE k <> '' AND t <> '' GROUP BY mapping_id, k
)
SELECT coalesce(e.mapping_id, m.mapping_id) AS mapping_id, coalesce(e.k, m.product_colour) AS product_colour,
  coalesce(e.t, m.generic_colour) AS generic_colour, CASE WHEN e.k IS NOT NULL THEN 'edit' ELSE 'mapping' END AS source
FROM e FULL OUTER JOIN m ON e.mapping_id = m.mapping_id AND e.k = m.product_colour
