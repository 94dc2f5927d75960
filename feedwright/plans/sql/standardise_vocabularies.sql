WITH availability_best AS (
  SELECT regexp_replace(lower(regexp_replace(availability, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '[^a-z0-9]', '', 'g') AS form, regexp_replace(availability, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS preferred FROM offers WHERE regexp_replace(lower(regexp_replace(availability, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '[^a-z0-9]', '', 'g') <> '' GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(lower(regexp_replace(availability, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '[^a-z0-9]', '', 'g') ORDER BY count(*) DESC, regexp_replace(availability, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 1
),
condition_best AS (
  SELECT regexp_replace(lower(regexp_replace(condition, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '[^a-z0-9]', '', 'g') AS form, regexp_replace(condition, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS preferred FROM offers WHERE regexp_replace(lower(regexp_replace(condition, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '[^a-z0-9]', '', 'g') <> '' GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(lower(regexp_replace(condition, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '[^a-z0-9]', '', 'g') ORDER BY count(*) DESC, regexp_replace(condition, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 1
),
language_best AS (
  SELECT regexp_replace(lower(regexp_replace(language, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '[^a-z0-9]', '', 'g') AS form, regexp_replace(language, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS preferred FROM offers WHERE regexp_replace(lower(regexp_replace(language, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '[^a-z0-9]', '', 'g') <> '' GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(lower(regexp_replace(language, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '[^a-z0-9]', '', 'g') ORDER BY count(*) DESC, regexp_replace(language, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 1
),
age_group_best AS (
  SELECT regexp_replace(lower(regexp_replace(age_group, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '[^a-z0-9]', '', 'g') AS form, regexp_replace(age_group, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS preferred FROM offers WHERE regexp_replace(lower(regexp_replace(age_group, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '[^a-z0-9]', '', 'g') <> '' GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(lower(regexp_replace(age_group, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '[^a-z0-9]', '', 'g') ORDER BY count(*) DESC, regexp_replace(age_group, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 1
),
gender_best AS (
  SELECT regexp_replace(lower(regexp_replace(gender, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '[^a-z0-9]', '', 'g') AS form, regexp_replace(gender, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS preferred FROM offers WHERE regexp_replace(lower(regexp_replace(gender, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '[^a-z0-9]', '', 'g') <> '' GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(lower(regexp_replace(gender, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '[^a-z0-9]', '', 'g') ORDER BY count(*) DESC, regexp_replace(gender, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) = 1
)
SELECT o.feed_id, o.line_no, o.merchant_id, o.id, o.title, o.description, o.link, o.image_link, coalesce(availability_best.preferred, o.availability) AS availability, o.price, o.sale_price, o.brand, o.gtin, o.mpn, coalesce(condition_best.preferred, o.condition) AS condition, coalesce(language_best.preferred, o.language) AS language, coalesce(age_group_best.preferred, o.age_group) AS age_group, o.product_type, coalesce(gender_best.preferred, o.gender) AS gender, o.color, o.google_product_category, o.size, o.item_group_id, o.custom_label_0
FROM offers o
LEFT JOIN availability_best ON availability_best.form = regexp_replace(lower(regexp_replace(o.availability, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '[^a-z0-9]', '', 'g')
LEFT JOIN condition_best ON condition_best.form = regexp_replace(lower(regexp_replace(o.condition, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '[^a-z0-9]', '', 'g')
LEFT JOIN language_best ON language_best.form = regexp_replace(lower(regexp_replace(o.language, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '[^a-z0-9]', '', 'g')
LEFT JOIN age_group_best ON age_group_best.form = regexp_replace(lower(regexp_replace(o.age_group, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '[^a-z0-9]', '', 'g')
LEFT JOIN gender_best ON gender_best.form = regexp_replace(lower(regexp_replace(o.gender, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')), '[^a-z0-9]', '', 'g')
