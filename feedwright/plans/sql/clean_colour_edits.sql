WITH m AS (
  SELECT mapping_id, k AS product_colour, arg_min(t, line_no) AS generic_colour, min(line_no) AS line_no
  FROM (SELECT mapping_id, line_no, lower(regexp_replace(coalesce(product_colour, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS k, lower(regexp_replace(coalesce(generic_colour, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS t FROM colour_mappings)
  WHERE k <> '' AND t <> ''
  GROUP BY mapping_id, k
),
mm AS (SELECT merchant_id, min(mapping_id) AS mapping_id FROM merchants GROUP BY merchant_id),
ok AS (
  SELECT DISTINCT mm.mapping_id, lower(regexp_replace(coalesce(o.color, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS k
  FROM offers o JOIN mm ON o.merchant_id = mm.merchant_id
  WHERE mm.mapping_id IS NOT NULL AND lower(regexp_replace(coalesce(o.color, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) <> ''
),
uk AS (SELECT ok.* FROM ok ANTI JOIN m ON m.mapping_id = ok.mapping_id AND m.product_colour = ok.k),
allowed AS (SELECT DISTINCT mapping_id, generic_colour FROM m),
e AS (
  SELECT edit_id, mapping_id, lower(regexp_replace(coalesce(product_colour, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS k, lower(regexp_replace(coalesce(generic_colour, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS t FROM colour_edits
),
flags AS (
  SELECT e.*,
    EXISTS (SELECT 1 FROM m WHERE m.mapping_id = e.mapping_id AND m.product_colour = e.k) AS known,
    EXISTS (SELECT 1 FROM uk WHERE uk.mapping_id = e.mapping_id AND uk.k = e.k) AS open,
    EXISTS (SELECT 1 FROM allowed a WHERE a.mapping_id = e.mapping_id AND a.generic_colour = e.t) AS ok_t
  FROM e
),
pre AS (
  SELECT *, CASE WHEN t = '' THEN 'blank_target' WHEN k = '' THEN 'blank_key'
    WHEN known THEN 'already_mapped' WHEN NOT open THEN 'not_unmapped'
    WHEN NOT ok_t THEN 'target_not_allowed' END AS pre FROM flags
),
win AS (SELECT mapping_id, k, min(edit_id) AS w FROM pre WHERE pre IS NULL GROUP BY mapping_id, k),
reviewed AS (
  SELECT pre.*, CASE WHEN pre.pre IS NOT NULL THEN pre.pre WHEN pre.edit_id <> win.w THEN 'duplicate_key' END AS reason
  FROM pre LEFT JOIN win ON pre.mapping_id = win.mapping_id AND pre.k = win.k
)
SELECT mapping_id, k AS product_colour, t AS generic_colour, edit_id FROM reviewed WHERE reason IS NULL
