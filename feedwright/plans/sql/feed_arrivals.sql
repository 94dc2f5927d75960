SELECT feed_id, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM offers GROUP BY feed_id
