WITH ordered AS (
  SELECT feed_id, lag(feed_id) OVER (PARTITION BY merchant_id ORDER BY uploaded_at, feed_id) AS previous_feed_id
  FROM feed_uploads WHERE feed_id IN (SELECT feed_id FROM offers)
),
snapshots AS (
  SELECT *, regexp_replace(id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS offer_id FROM offers
  WHERE regexp_replace(id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY feed_id, regexp_replace(id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') ORDER BY line_no DESC) = 1
),
n AS (SELECT s.*, previous_feed_id FROM snapshots s JOIN ordered USING (feed_id) WHERE previous_feed_id IS NOT NULL),
o AS (SELECT s.*, u.feed_id AS next_feed_id FROM snapshots s JOIN ordered u ON u.previous_feed_id = s.feed_id),
compared AS (
  SELECT coalesce(n.feed_id, o.next_feed_id) AS feed_id, coalesce(n.previous_feed_id, o.feed_id) AS previous_feed_id,
    coalesce(n.offer_id, o.offer_id) AS offer_id,
    CASE WHEN o.offer_id IS NULL THEN 'added' WHEN n.offer_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    concat_ws(',', CASE WHEN coalesce(n.title, '') <> coalesce(o.title, '') THEN 'title' END,
    CASE WHEN coalesce(n.description, '') <> coalesce(o.description, '') THEN 'description' END,
    CASE WHEN coalesce(n.link, '') <> coalesce(o.link, '') THEN 'link' END,
    CASE WHEN coalesce(n.image_link, '') <> coalesce(o.image_link, '') THEN 'image_link' END,
    CASE WHEN coalesce(n.availability, '') <> coalesce(o.availability, '') THEN 'availability' END,
    CASE WHEN coalesce(n.price, '') <> coalesce(o.price, '') THEN 'price' END,
    CASE WHEN coalesce(n.sale_price, '') <> coalesce(o.sale_price, '') THEN 'sale_price' END,
    CASE WHEN coalesce(n.brand, '') <> coalesce(o.brand, '') THEN 'brand' END,
    CASE WHEN coalesce(n.gtin, '') <> coalesce(o.gtin, '') THEN 'gtin' END,
    CASE WHEN coalesce(n.mpn, '') <> coalesce(o.mpn, '') THEN 'mpn' END,
    CASE WHEN coalesce(n.condition, '') <> coalesce(o.condition, '') THEN 'condition' END,
    CASE WHEN coalesce(n.language, '') <> coalesce(o.language, '') THEN 'language' END,
    CASE WHEN coalesce(n.age_group, '') <> coalesce(o.age_group, '') THEN 'age_group' END,
    CASE WHEN coalesce(n.product_type, '') <> coalesce(o.product_type, '') THEN 'product_type' END,
    CASE WHEN coalesce(n.gender, '') <> coalesce(o.gender, '') THEN 'gender' END,
    CASE WHEN coalesce(n.color, '') <> coalesce(o.color, '') THEN 'color' END,
    CASE WHEN coalesce(n.google_product_category, '') <> coalesce(o.google_product_category, '') THEN 'google_product_category' END,
    CASE WHEN coalesce(n.size, '') <> coalesce(o.size, '') THEN 'size' END,
    CASE WHEN coalesce(n.item_group_id, '') <> coalesce(o.item_group_id, '') THEN 'item_group_id' END,
    CASE WHEN coalesce(n.custom_label_0, '') <> coalesce(o.custom_label_0, '') THEN 'custom_label_0' END) AS differing
  FROM n FULL JOIN o ON n.feed_id = o.next_feed_id AND n.offer_id = o.offer_id
)
SELECT feed_id, previous_feed_id, offer_id, change, CASE WHEN change = 'changed' THEN differing END AS changed_columns
FROM compared WHERE change <> 'changed' OR differing <> ''
