WITH g AS (
  SELECT feed_id, regexp_replace(coalesce(gtin, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS g
  FROM (SELECT feed_id, gtin FROM offers UNION ALL SELECT feed_id, gtin FROM feed_supplements)
),
c AS (
  SELECT feed_id, CASE
    WHEN g = '' THEN 'blank'
    WHEN regexp_full_match(g, '\d+([.,]\d+)?[eE][-+]?\d+') THEN 'damaged'
    WHEN NOT regexp_full_match(g, '\d+') THEN 'non_numeric'
    WHEN length(g) NOT IN (8, 12, 13, 14) THEN 'wrong_length'
    ELSE 'valid' END AS c
  FROM g
)
SELECT feed_id, count(*) AS total_rows, count(*) FILTER (c = 'blank') AS blank_rows, count(*) FILTER (c = 'damaged') AS damaged_rows,
  count(*) FILTER (c = 'non_numeric') AS non_numeric_rows, count(*) FILTER (c = 'wrong_length') AS wrong_length_rows,
  count(*) FILTER (c = 'valid') AS valid_rows
FROM c GROUP BY feed_id
