WITH v AS (SELECT regexp_replace(coalesce(color, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS variant FROM offers)
SELECT lower(variant) AS colour_key, variant, count(*) AS product_count FROM v WHERE lower(variant) <> '' GROUP BY 1, 2
