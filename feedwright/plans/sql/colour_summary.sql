WITH c AS (SELECT feed_id, regexp_replace(coalesce(color, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS colour FROM offers),
counts AS (SELECT feed_id, colour, count(*) AS product_count FROM c WHERE colour <> '' GROUP BY feed_id, colour)
SELECT feed_id, colour, product_count,
  round_even((product_count)::DOUBLE / nullif(sum(product_count) OVER (PARTITION BY feed_id), 0) * 100 * 100, 0) / 100 AS pct_products,
  sum(product_count) OVER (PARTITION BY feed_id)::BIGINT AS non_empty_rows
FROM counts
