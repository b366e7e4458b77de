WITH names AS (
    SELECT DISTINCT lower(trim(product_category_name_english)) AS product_category_name_english FROM category_translation
)
-- Words split on '_'; the fixed acronym spellings kept; other words starting a-z capitalised.
SELECT product_category_name_english,
       array_to_string(list_transform(string_split(replace(product_category_name_english, '_', ' '), ' '), lambda w: coalesce(
               CASE w WHEN 'cds' THEN 'CDs' WHEN 'dvds' THEN 'DVDs' WHEN 'pc' THEN 'PC' WHEN 'tv' THEN 'TV'
                      WHEN 'usb' THEN 'USB' WHEN 'hdmi' THEN 'HDMI' WHEN 'blu' THEN 'Blu' WHEN 'ray' THEN 'Ray' END,
               CASE WHEN regexp_matches(w, '^[a-z]') THEN upper(substr(w, 1, 1)) || substr(w, 2) ELSE w END)), ' ') AS display_name
FROM names
