"""Cleaning rules on small hand-made rows, including malformed ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlake.config import DEFAULT
from orderlake.operators import cleaning
from orderlake.sources.raw import raw_schema


def raw(spark, table, data):
    return spark.createDataFrame(data, raw_schema(table))


def test_zip_padding_and_address_case(spark):
    df = raw(
        spark,
        "customers",
        [
            ("c1", "p1", " 123 ", "  São Paulo ", " sp "),
            ("c2", "p2", "1234567", "RIO", "rj"),
            ("c3", "p3", None, None, None),
            ("c4", "p4", "01310", "belo  horizonte", "MG"),
        ],
    )
    out = {r.customer_id: r for r in cleaning.clean_customers(df).collect()}
    assert out["c1"].customer_zip_code_prefix == "00123"
    assert out["c1"].customer_city == "são paulo"
    assert out["c1"].customer_state == "SP"
    assert out["c2"].customer_zip_code_prefix == "34567"
    assert out["c3"].customer_zip_code_prefix is None and out["c3"].customer_city is None
    assert out["c4"].customer_city == "belo  horizonte"


def test_timestamps_parse_strictly(spark):
    texts = [
        ("o1", "2017-03-01 10:15:00"),
        ("o2", " 2017-03-01 10:15:07 "),
        ("o3", "2017-02-30 10:15:00"),
        ("o4", "0000-00-00 00:00:00"),
        ("o5", "not set"),
        ("o6", ""),
        ("o7", None),
        ("o8", "2017-03-01"),
        ("o9", "0000-01-01 00:00:00"),
    ]
    df = raw(spark, "orders", [(o, "c", " DELIVERED ", t, None, None, None, None) for o, t in texts])
    out = {r.order_id: r for r in cleaning.clean_orders(df).collect()}
    assert out["o1"].order_purchase_timestamp == dt.datetime(2017, 3, 1, 10, 15)
    assert out["o2"].order_purchase_timestamp == dt.datetime(2017, 3, 1, 10, 15, 7)
    for bad in ("o3", "o4", "o5", "o6", "o7", "o8", "o9"):
        assert out[bad].order_purchase_timestamp is None, bad
    assert {r.order_status for r in out.values()} == {"delivered"}


def test_item_typing_and_shipping_flag(spark):
    df = raw(
        spark,
        "order_items",
        [
            ("o1", "1", "p", "s", "2018-12-31 00:00:00", "10.00", "0.00"),
            ("o1", "2", "p", "s", "2018-12-31 00:00:01", "10.005", "abc"),
            ("o2", " 3 ", "p", "s", None, "n/a", "1.5"),
            ("o3", "x", "p", "s", "2020-01-01 00:00:00", None, "2"),
        ],
    )
    out = {(r.order_id, r.order_item_id): r for r in cleaning.clean_order_items(df, DEFAULT).collect()}
    assert out[("o1", 1)].flag_shipping_limit_anomaly == 0
    assert out[("o1", 2)].flag_shipping_limit_anomaly == 1
    assert out[("o1", 2)].price == Decimal("10.01")
    assert out[("o1", 2)].freight_value is None
    assert out[("o2", 3)].price is None and out[("o2", 3)].flag_shipping_limit_anomaly == 0
    assert out[("o3", None)].flag_shipping_limit_anomaly == 1


def test_payment_type_normalised_and_flagged(spark):
    df = raw(spark, "payments", [("o1", "1", " Not_Defined ", "0", "0.00"), ("o1", "2", None, "", "5.50")])
    out = {r.payment_sequential: r for r in cleaning.clean_payments(df).collect()}
    assert out[1].payment_type == "not_defined" and out[1].flag_undefined_type == 1
    assert out[2].payment_type is None and out[2].flag_undefined_type == 0
    assert out[2].payment_installments is None and out[2].payment_value == Decimal("5.50")


def test_display_labels_keep_acronyms(spark):
    df = raw(
        spark,
        "category_translation",
        [
            ("a", "music_cds_dvds"),
            ("b", "usb_hdmi_cables"),
            ("c", " TV_audio_video "),
            ("d", "home_comfrot"),
            ("e", "pc_gamer"),
            ("f", "blu_ray_2nd_edition"),
        ],
    )
    labels = {r.product_category_name_english: r.display_name for r in cleaning.category_display_labels(df, DEFAULT).collect()}
    assert labels["music_cds_dvds"] == "Music CDs DVDs"
    assert labels["usb_hdmi_cables"] == "USB HDMI Cables"
    assert labels["tv_audio_video"] == "TV Audio Video"
    assert labels["home_comfrot"] == "Home Comfrot"
    assert labels["pc_gamer"] == "PC Gamer"
    assert labels["blu_ray_2nd_edition"] == "Blu Ray 2nd Edition"


def test_category_lookup_patches(spark):
    df = raw(spark, "category_translation", [(" Casa ", "home_comfrot"), ("livros", "books"), ("jardim", "garden_furnture")])
    out = {r.product_category_name: r for r in cleaning.clean_category_translation(spark, df, DEFAULT).collect()}
    assert len(out) == 3 + len(DEFAULT.category_additions)
    assert out["casa"].product_category_name_english == "home_comfort"
    assert out["casa"].display_name == "Home Comfort" and out["casa"].is_manual_override == 1
    assert out["livros"].is_manual_override == 0 and out["livros"].display_name == "Books"
    assert out["jardim"].product_category_name_english == "garden_furniture"
    assert out["unknown"].display_name == "Unknown"
    assert out["smerdo_humi"].display_name == "Smart Home"


def test_products_resolve_category_and_flag_dimensions(spark):
    lookup = cleaning.clean_category_translation(
        spark, raw(spark, "category_translation", [("livros", "books")]), DEFAULT
    )
    products = raw(
        spark,
        "products",
        [
            ("p1", " LIVROS ", "10", "200", "1", "300", "10", "10", "10"),
            ("p2", None, None, None, None, "abc", "1", "1", "1"),
            ("p3", "mystery", "1", "1", "1", None, "1", "1", "1"),
        ],
    )
    out = {r.product_id: r for r in cleaning.clean_products(products, lookup, DEFAULT).collect()}
    assert (out["p1"].product_category_name, out["p1"].category_name_english, out["p1"].category_display_name) == (
        "livros",
        "books",
        "Books",
    )
    assert out["p1"].product_name_length == 10 and out["p1"].flag_missing_dimensions == 0
    assert out["p2"].product_category_name == "unknown" and out["p2"].category_display_name == "Unknown"
    assert out["p2"].product_weight_g is None and out["p2"].flag_missing_dimensions == 0
    assert out["p3"].category_name_english == "unknown" and out["p3"].product_category_name == "mystery"
    assert out["p3"].flag_missing_dimensions == 1


def test_geolocation_box_is_inclusive_and_copies_count(spark):
    df = raw(
        spark,
        "geolocation",
        [
            ("1001", "-34.0", "-74.0", "x", "y"),
            ("1001", "-34.0", "-74.0", "x", "y"),
            ("1001", "5.5", "-32.0", "x", "y"),
            ("1001", "5.500001", "-32.0", "x", "y"),
            ("1001", "5.5000004", "-32.0", "x", "y"),
            ("1001", "n/a", "-40", "x", "y"),
            ("2002", "10", "10", "x", "y"),
        ],
    )
    out = {r.geolocation_zip_code_prefix: r for r in cleaning.geolocation_centroids(df, DEFAULT).collect()}
    z = out["01001"]
    assert (z.sample_count, z.filtered_count, z.is_coordinates_missing) == (4, 2, 0)
    assert abs(z.geolocation_lat_avg - (-34 - 34 + 5.5 + 5.5) / 4) < 1e-9
    assert out["02002"].is_coordinates_missing == 1 and out["02002"].geolocation_lat_avg is None


def test_review_dedupe_order_of_preference(spark):
    # made-up review rows for the test
    df = raw(
        spark,
        "reviews",
        [
            ("r2", "o1", "3", None, "ok", "2018-01-02 00:00:00", "2018-01-03 00:00:00"),
            ("r1", "o1", "4", None, "later answer", "2018-01-02 00:00:00", "2018-01-04 00:00:00"),
            ("r0", "o1", "5", None, "no times", None, None),
            ("rb", "o2", "1", "t", "same times\r\nline", "2018-02-01 00:00:00", "2018-02-02 00:00:00"),
            ("ra", "o2", "2", "t", "same times", "2018-02-01 00:00:00", "2018-02-02 00:00:00"),
            ("rs", "o3", "5", None, None, None, None),
            ("rs", "o4", "4", None, None, "2018-03-01 00:00:00", None),
        ],
    )
    out = {r.order_id: r for r in cleaning.dedupe_reviews(df).collect()}
    assert out["o1"].review_id == "r1"
    assert out["o2"].review_id == "ra"
    assert out["o3"].review_id == "rs" and out["o4"].review_id == "rs"
    assert len(out) == 4
