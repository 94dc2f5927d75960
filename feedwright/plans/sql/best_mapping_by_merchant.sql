WITH m AS (
  SELECT DISTINCT mapping_id, lower(regexp_replace(coalesce(product_colour, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS k FROM colour_mappings
  WHERE lower(regexp_replace(coalesce(product_colour, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) <> '' AND lower(regexp_replace(coalesce(generic_colour, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) <> ''
),
o AS (SELECT merchant_id, lower(regexp_replace(coalesce(color, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS k FROM offers),
covered AS (SELECT merchant_id, mapping_id, count(*) AS n FROM o JOIN m USING (k) GROUP BY ALL),
best AS (SELECT * FROM covered QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY n DESC, mapping_id) = 1),
totals AS (SELECT merchant_id, count(*) AS total_rows FROM o GROUP BY ALL)
SELECT t.merchant_id, b.mapping_id AS best_mapping_id, coalesce(b.n, 0) AS best_rows,
  s.mapping_id AS current_mapping_id, coalesce(c.n, 0) AS current_rows, t.total_rows
FROM totals t LEFT JOIN best b ON b.merchant_id = t.merchant_id
LEFT JOIN merchants s ON s.merchant_id = t.merchant_id
LEFT JOIN covered c ON c.merchant_id = t.merchant_id AND c.mapping_id = s.mapping_id
