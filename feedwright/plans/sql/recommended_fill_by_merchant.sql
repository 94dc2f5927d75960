SELECT merchant_id, 'title' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE coalesce(title, '') <> '') AS non_empty, round_even((count(*) FILTER (WHERE coalesce(title, '') <> ''))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100 AS pct_filled FROM offers GROUP BY merchant_id
UNION ALL
SELECT merchant_id, 'availability' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE coalesce(availability, '') <> '') AS non_empty, round_even((count(*) FILTER (WHERE coalesce(availability, '') <> ''))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100 AS pct_filled FROM offers GROUP BY merchant_id
UNION ALL
SELECT merchant_id, 'price' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE coalesce(price, '') <> '') AS non_empty, round_even((count(*) FILTER (WHERE coalesce(price, '') <> ''))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100 AS pct_filled FROM offers GROUP BY merchant_id
UNION ALL
SELECT merchant_id, 'brand' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE coalesce(brand, '') <> '') AS non_empty, round_even((count(*) FILTER (WHERE coalesce(brand, '') <> ''))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100 AS pct_filled FROM offers GROUP BY merchant_id
UNION ALL
SELECT merchant_id, 'gtin' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE coalesce(gtin, '') <> '') AS non_empty, round_even((count(*) FILTER (WHERE coalesce(gtin, '') <> ''))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100 AS pct_filled FROM offers GROUP BY merchant_id
UNION ALL
SELECT merchant_id, 'mpn' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE coalesce(mpn, '') <> '') AS non_empty, round_even((count(*) FILTER (WHERE coalesce(mpn, '') <> ''))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100 AS pct_filled FROM offers GROUP BY merchant_id
UNION ALL
SELECT merchant_id, 'condition' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE coalesce(condition, '') <> '') AS non_empty, round_even((count(*) FILTER (WHERE coalesce(condition, '') <> ''))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100 AS pct_filled FROM offers GROUP BY merchant_id
UNION ALL
SELECT merchant_id, 'language' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE coalesce(language, '') <> '') AS non_empty, round_even((count(*) FILTER (WHERE coalesce(language, '') <> ''))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100 AS pct_filled FROM offers GROUP BY merchant_id
UNION ALL
SELECT merchant_id, 'age_group' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE coalesce(age_group, '') <> '') AS non_empty, round_even((count(*) FILTER (WHERE coalesce(age_group, '') <> ''))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100 AS pct_filled FROM offers GROUP BY merchant_id
UNION ALL
SELECT merchant_id, 'product_type' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE coalesce(product_type, '') <> '') AS non_empty, round_even((count(*) FILTER (WHERE coalesce(product_type, '') <> ''))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100 AS pct_filled FROM offers GROUP BY merchant_id
UNION ALL
SELECT merchant_id, 'gender' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE coalesce(gender, '') <> '') AS non_empty, round_even((count(*) FILTER (WHERE coalesce(gender, '') <> ''))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100 AS pct_filled FROM offers GROUP BY merchant_id
UNION ALL
SELECT merchant_id, 'color' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE coalesce(color, '') <> '') AS non_empty, round_even((count(*) FILTER (WHERE coalesce(color, '') <> ''))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100 AS pct_filled FROM offers GROUP BY merchant_id
UNION ALL
SELECT merchant_id, 'google_product_category' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE coalesce(google_product_category, '') <> '') AS non_empty, round_even((count(*) FILTER (WHERE coalesce(google_product_category, '') <> ''))::DOUBLE / nullif(count(*), 0) * 100 * 100, 0) / 100 AS pct_filled FROM offers GROUP BY merchant_id
