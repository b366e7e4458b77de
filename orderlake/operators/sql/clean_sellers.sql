SELECT seller_id,
       right('00000' || trim(seller_zip_code_prefix), 5) AS seller_zip_code_prefix,
       lower(trim(seller_city)) AS seller_city, upper(trim(seller_state)) AS seller_state
FROM sellers
