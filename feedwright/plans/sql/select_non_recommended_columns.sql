SELECT feed_id, line_no, coalesce(id, '') AS id, coalesce(description, '') AS description, coalesce(link, '') AS link, coalesce(image_link, '') AS image_link, coalesce(sale_price, '') AS sale_price, coalesce(size, '') AS size, coalesce(item_group_id, '') AS item_group_id, coalesce(custom_label_0, '') AS custom_label_0 FROM offers
