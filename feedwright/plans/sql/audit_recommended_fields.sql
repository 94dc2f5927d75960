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
rf AS (SELECT * FROM (VALUES ('title', 0), ('availability', 1), ('price', 2), ('brand', 3), ('gtin', 4), ('mpn', 5), ('condition', 6), ('language', 7), ('age group', 8), ('product type', 9), ('gender', 10), ('color', 11), ('google product category', 12)) AS t(field, field_order)),
chosen AS (
  SELECT hc.feed_id, rf.field, arg_max(hc.column_name, hc.position) AS column_name, max(hc.position) AS position
  FROM hcols hc JOIN rf ON regexp_replace(lower(hc.column_name), '[^a-z0-9]', '', 'g') = regexp_replace(lower(rf.field), '[^a-z0-9]', '', 'g')
  GROUP BY hc.feed_id, rf.field
),
fills AS (SELECT feed_id, column_name, count(*) AS n FROM cells WHERE value <> '' GROUP BY 1, 2),
hf AS (SELECT hn.feed_id, rf.field FROM hn, rf)
SELECT hf.feed_id, hf.field, ch.column_name, ch.column_name IS NOT NULL AS present, coalesce(fills.n, 0)::BIGINT AS non_empty
FROM hf LEFT JOIN chosen ch ON hf.feed_id = ch.feed_id AND hf.field = ch.field
LEFT JOIN fills ON fills.feed_id = hf.feed_id AND fills.column_name = ch.column_name
