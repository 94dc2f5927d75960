WITH r AS (SELECT feed_id, price, sale_price FROM offers UNION ALL SELECT feed_id, price, sale_price FROM feed_supplements),
p AS (
  SELECT feed_id, 'price' AS column_name, regexp_replace(coalesce(price, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS price_text FROM r
  UNION ALL SELECT feed_id, 'sale_price', regexp_replace(coalesce(sale_price, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') FROM r
)
SELECT feed_id, column_name, price_text, count(*) AS product_count FROM p
WHERE price_text <> ''
  AND NOT regexp_full_match(price_text, '\d+([.,]\d+)?[\t-\r\x1c-\x1f\x85\pZ]+[a-zA-Z]{3}')
  AND NOT regexp_full_match(price_text, '[a-zA-Z]{3}[\t-\r\x1c-\x1f\x85\pZ]+\d+([.,]\d+)?')
GROUP BY ALL
