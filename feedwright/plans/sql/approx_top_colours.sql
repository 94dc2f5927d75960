WITH c AS (SELECT merchant_id, lower(regexp_replace(coalesce(color, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS colour_key, count(*) AS product_count FROM offers WHERE lower(regexp_replace(coalesce(color, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) <> '' GROUP BY 1, 2)
SELECT merchant_id, colour_key, product_count FROM (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY product_count DESC, colour_key) AS rn FROM c) WHERE rn <= 10
