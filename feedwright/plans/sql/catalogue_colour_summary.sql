WITH cand AS (
  SELECT o.*, regexp_replace(o.id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS offer_id, u.uploaded_at FROM offers o LEFT JOIN feed_uploads u ON o.feed_id = u.feed_id
  WHERE regexp_replace(o.id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') IS NOT NULL AND regexp_replace(o.id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') <> ''
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY merchant_id, offer_id ORDER BY uploaded_at DESC, feed_id DESC, line_no DESC) AS rn FROM cand
),
catalogue AS (SELECT * FROM ranked WHERE rn = 1),
counts AS (SELECT merchant_id, regexp_replace(coalesce(color, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS colour, count(*) AS product_count FROM catalogue WHERE regexp_replace(coalesce(color, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') <> '' GROUP BY 1, 2)
SELECT merchant_id, colour, product_count, round_even((product_count)::DOUBLE / nullif(sum(product_count) OVER (PARTITION BY merchant_id), 0) * 100 * 100, 0) / 100 AS pct_products FROM counts
