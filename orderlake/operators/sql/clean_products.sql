WITH base AS (
    SELECT lower(trim(product_category_name)) AS product_category_name,
           lower(trim(product_category_name_english)) AS english_raw
    FROM category_translation
),
-- Misspelt English names in the source and their fixes.
fixed AS (
    SELECT product_category_name, english_raw,
           CASE english_raw
                WHEN 'garden_furnture' THEN 'garden_furniture'
                WHEN 'home_comfrot' THEN 'home_comfort'
                WHEN 'constuction_materials' THEN 'construction_materials'
                WHEN 'musical_instrumnets' THEN 'musical_instruments'
                WHEN 'helth_supplements' THEN 'health_supplements' END AS fix
    FROM base
),
lookup AS (
    SELECT product_category_name, coalesce(fix, english_raw) AS product_category_name_english,
           array_to_string(list_transform(string_split(replace(coalesce(fix, english_raw), '_', ' '), ' '), lambda w: coalesce(
               CASE w WHEN 'cds' THEN 'CDs' WHEN 'dvds' THEN 'DVDs' WHEN 'pc' THEN 'PC' WHEN 'tv' THEN 'TV'
                      WHEN 'usb' THEN 'USB' WHEN 'hdmi' THEN 'HDMI' WHEN 'blu' THEN 'Blu' WHEN 'ray' THEN 'Ray' END,
               CASE WHEN regexp_matches(w, '^[a-z]') THEN upper(substr(w, 1, 1)) || substr(w, 2) ELSE w END)), ' ') AS display_name,
           (fix IS NOT NULL)::INTEGER AS is_manual_override
    FROM fixed
    UNION ALL
    -- Rows the source lacks, with their labels.
    SELECT * FROM (VALUES ('smerdo_humi', 'smart_home', 'Smart Home', 1),
                          ('codshino_eppkoensiso_smekko', 'kitchen_appliances_small', 'Small Kitchen Appliances', 1),
                          ('unknown', 'unknown', 'Unknown', 1))
        AS t(product_category_name, product_category_name_english, display_name, is_manual_override)
),
clean_products AS (
    SELECT p.product_id, coalesce(lower(trim(p.product_category_name)), 'unknown') AS product_category_name,
           coalesce(l.product_category_name_english, 'unknown') AS category_name_english,
           coalesce(l.display_name, 'Unknown') AS category_display_name,
           CASE WHEN regexp_full_match(trim(p.product_name_lenght), '[0-9]+') THEN try_cast(trim(p.product_name_lenght) AS INTEGER) END AS product_name_length,
           CASE WHEN regexp_full_match(trim(p.product_description_lenght), '[0-9]+') THEN try_cast(trim(p.product_description_lenght) AS INTEGER) END AS product_description_length,
           CASE WHEN regexp_full_match(trim(p.product_photos_qty), '[0-9]+') THEN try_cast(trim(p.product_photos_qty) AS INTEGER) END AS product_photos_qty,
           CASE WHEN regexp_full_match(trim(p.product_weight_g), '[0-9]+') THEN try_cast(trim(p.product_weight_g) AS INTEGER) END AS product_weight_g,
           CASE WHEN regexp_full_match(trim(p.product_length_cm), '[0-9]+') THEN try_cast(trim(p.product_length_cm) AS INTEGER) END AS product_length_cm,
           CASE WHEN regexp_full_match(trim(p.product_height_cm), '[0-9]+') THEN try_cast(trim(p.product_height_cm) AS INTEGER) END AS product_height_cm,
           CASE WHEN regexp_full_match(trim(p.product_width_cm), '[0-9]+') THEN try_cast(trim(p.product_width_cm) AS INTEGER) END AS product_width_cm,
           (p.product_weight_g IS NULL OR p.product_length_cm IS NULL OR p.product_height_cm IS NULL
            OR p.product_width_cm IS NULL)::INTEGER AS flag_missing_dimensions
    FROM products p
    LEFT JOIN lookup l ON l.product_category_name = coalesce(lower(trim(p.product_category_name)), 'unknown')
)
SELECT * FROM clean_products
