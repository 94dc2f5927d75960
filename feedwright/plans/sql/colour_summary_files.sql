WITH fl AS (SELECT feed_id, line_no, regexp_replace(line, '\r$', '') AS text FROM feed_lines),
hdr_f AS (
  SELECT feed_id, list_transform(regexp_extract_all('	' || regexp_replace(text, '^\x{FEFF}', ''), '\t("(?:[^"]|"")*(?:"[^\t]*)?|[^\t]*)', 1), lambda f: CASE WHEN starts_with(f, '"') THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract(f, '(?s)^"(?:[^"]|"")*"(.*)$', 1) ELSE f END) AS f
  FROM fl WHERE line_no = 1
),
hx AS (SELECT feed_id, generate_subscripts(f, 1) - 1 AS position, unnest(f) AS field FROM hdr_f),
h0 AS (SELECT feed_id, position, CASE WHEN field = '' THEN 'Unnamed: ' || position::VARCHAR ELSE field END AS n0 FROM hx),
h1 AS (SELECT feed_id, position, CASE WHEN rn = 1 THEN n0 ELSE n0 || '.' || (rn - 1)::VARCHAR END AS n1
       FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, n0 ORDER BY position) AS rn FROM h0)),
hcols AS (SELECT feed_id, position::INTEGER AS position, CASE WHEN rn = 1 THEN n1 ELSE n1 || '.' || (rn - 1)::VARCHAR END AS column_name
       FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, n1 ORDER BY position) AS rn FROM h1)),
hn AS (SELECT feed_id, count(*) AS n_header FROM hcols GROUP BY feed_id),
dl AS (
  SELECT fl.feed_id, fl.line_no, fl.text, CASE WHEN fl.text = '' THEN [] ELSE list_transform(regexp_extract_all('	' || fl.text, '\t("(?:[^"]|"")*(?:"[^\t]*)?|[^\t]*)', 1), lambda f: CASE WHEN starts_with(f, '"') THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract(f, '(?s)^"(?:[^"]|"")*"(.*)$', 1) ELSE f END) END AS f
  FROM fl WHERE fl.line_no > 1
),
cls AS (
  SELECT dl.*, len(dl.f) AS n_fields, hn.n_header,
    CASE WHEN dl.text = '' THEN 'empty' WHEN len(dl.f) > hn.n_header THEN 'long'
         WHEN len(dl.f) < hn.n_header THEN 'short' ELSE 'full' END AS kind
  FROM dl JOIN hn ON dl.feed_id = hn.feed_id
),
kept AS (SELECT * FROM cls WHERE kind IN ('short', 'full')),
cells AS (
  SELECT k.feed_id, k.line_no, hc.column_name, coalesce(k.f[hc.position + 1], '') AS value
  FROM kept k JOIN hcols hc ON k.feed_id = hc.feed_id
),
cc AS (
  SELECT feed_id, CASE
    WHEN list_contains(list(column_name), 'generic_colour') THEN 'generic_colour'
    WHEN list_contains(list(column_name), 'product_colour') THEN 'product_colour'
    WHEN list_contains(list(column_name), 'color') THEN 'color'
    WHEN list_contains(list(column_name), 'colour') THEN 'colour' END AS colour_column
  FROM hcols GROUP BY feed_id
),
ccells AS (
  SELECT c.feed_id, c.line_no, cc.colour_column, c.value
  FROM cells c JOIN cc ON c.feed_id = cc.feed_id AND c.column_name = cc.colour_column
),
counts AS (SELECT feed_id, colour_column, regexp_replace(value, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS colour, count(*) AS product_count FROM ccells WHERE regexp_replace(value, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') <> '' GROUP BY 1, 2, 3)
SELECT feed_id, colour_column, colour, product_count, round_even((product_count)::DOUBLE / nullif(sum(product_count) OVER (PARTITION BY feed_id), 0) * 100 * 100, 0) / 100 AS pct_products FROM counts
