WITH l AS (SELECT DISTINCT feed_id, regexp_replace(id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS offer_id, line_no FROM offers WHERE regexp_replace(id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') <> '')
SELECT feed_id, offer_id, count(*) AS n_lines, min(line_no) AS first_line FROM l GROUP BY 1, 2 HAVING count(*) >= 2
