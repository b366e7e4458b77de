WITH pts AS (
    SELECT right('00000' || trim(geolocation_zip_code_prefix), 5) AS zip,
           CASE WHEN regexp_full_match(trim(geolocation_lat), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(geolocation_lat) AS DECIMAL(10,6)) END AS lat, CASE WHEN regexp_full_match(trim(geolocation_lng), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(geolocation_lng) AS DECIMAL(10,6)) END AS lng
    FROM geolocation
),
v AS (SELECT zip, lat, lng, coalesce(lat BETWEEN -34 AND 5.5 AND lng BETWEEN -74 AND -32, false) AS ok FROM pts)
SELECT zip AS geolocation_zip_code_prefix,
       avg(lat) FILTER (WHERE ok)::DOUBLE AS geolocation_lat_avg,
       avg(lng) FILTER (WHERE ok)::DOUBLE AS geolocation_lng_avg,
       count(*) FILTER (WHERE ok)::INTEGER AS sample_count,
       count(*) FILTER (WHERE NOT ok)::INTEGER AS filtered_count,
       (count(*) FILTER (WHERE ok) = 0)::INTEGER AS is_coordinates_missing
FROM v GROUP BY zip
