"""Cleaning layer: type, normalise and flag the raw tables.

Anomalies are flagged, never deleted; the only row reductions are the one-review-
per-order rule and the reduction of raw coordinate points to one centroid per zip.
Each function is ``raw DataFrame -> cleaned DataFrame`` and is a narrow
projection except for the two reductions, which aggregate with map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import Settings
from orderlake.functions import columns as C

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

PRODUCT_INTEGERS = (
    ("product_name_lenght", "product_name_length"),
    ("product_description_lenght", "product_description_length"),
    ("product_photos_qty", "product_photos_qty"),
    ("product_weight_g", "product_weight_g"),
    ("product_length_cm", "product_length_cm"),
    ("product_height_cm", "product_height_cm"),
    ("product_width_cm", "product_width_cm"),
)

DIMENSION_COLUMNS = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def clean_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        "customer_id",
        "customer_unique_id",
        C.pad_zip("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        C.norm_lower("customer_city").alias("customer_city"),
        C.norm_upper("customer_state").alias("customer_state"),
    )


def clean_sellers(raw: DataFrame) -> DataFrame:
    return raw.select(
        "seller_id",
        C.pad_zip("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
        C.norm_lower("seller_city").alias("seller_city"),
        C.norm_upper("seller_state").alias("seller_state"),
    )


def geolocation_points(raw: DataFrame, cfg: Settings) -> DataFrame:
    """Raw points with padded zip, typed coordinates and a validity flag."""
    lat = C.parse_decimal("geolocation_lat", 10, 6)
    lng = C.parse_decimal("geolocation_lng", 10, 6)
    pts = raw.select(
        C.pad_zip("geolocation_zip_code_prefix").alias("zip"),
        lat.alias("lat"),
        lng.alias("lng"),
    )
    valid = (
        F.col("lat").isNotNull()
        & F.col("lng").isNotNull()
        & F.col("lat").between(F.lit(cfg.lat_min), F.lit(cfg.lat_max))
        & F.col("lng").between(F.lit(cfg.lng_min), F.lit(cfg.lng_max))
    )
    return pts.withColumn("is_valid", F.coalesce(valid, F.lit(False)))


def geolocation_centroids(raw: DataFrame, cfg: Settings) -> DataFrame:
    """One centroid per padded zip over the points inside the bounding box.

    Every copy of a repeated point counts. The aggregate is partial per task, so a
    zip holding a large share of all points is combined map-side before the shuffle.
    """
    pts = geolocation_points(raw, cfg)
    agg = pts.groupBy(F.col("zip").alias("geolocation_zip_code_prefix")).agg(
        F.avg(F.when(F.col("is_valid"), F.col("lat"))).cast("double").alias("geolocation_lat_avg"),
        F.avg(F.when(F.col("is_valid"), F.col("lng"))).cast("double").alias("geolocation_lng_avg"),
        F.count_if(F.col("is_valid")).cast("int").alias("sample_count"),
        F.count_if(~F.col("is_valid")).cast("int").alias("filtered_count"),
    )
    return agg.withColumn("is_coordinates_missing", (F.col("sample_count") == 0).cast("int"))


def clean_orders(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id",
        "customer_id",
        C.norm_lower("order_status").alias("order_status"),
        *[C.parse_ts(c).alias(c) for c in ORDER_TIMES],
    )


def clean_order_items(raw: DataFrame, cfg: Settings) -> DataFrame:
    limit = C.parse_ts("shipping_limit_date")
    return raw.select(
        "order_id",
        C.parse_int("order_item_id").alias("order_item_id"),
        "product_id",
        "seller_id",
        limit.alias("shipping_limit_date"),
        C.parse_decimal("price").alias("price"),
        C.parse_decimal("freight_value").alias("freight_value"),
    ).withColumn(
        "flag_shipping_limit_anomaly",
        F.coalesce(
            (F.col("shipping_limit_date") > C.ts_lit(cfg.shipping_limit_cutoff)).cast("int"), F.lit(0)
        ),
    )


def clean_payments(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id",
        C.parse_int("payment_sequential").alias("payment_sequential"),
        C.norm_lower("payment_type").alias("payment_type"),
        C.parse_int("payment_installments").alias("payment_installments"),
        C.parse_decimal("payment_value").alias("payment_value"),
    ).withColumn(
        "flag_undefined_type", F.coalesce((F.col("payment_type") == "not_defined").cast("int"), F.lit(0))
    )


def category_display_labels(raw_lookup: DataFrame, cfg: Settings) -> DataFrame:
    """One readable label per distinct English category name."""
    names = raw_lookup.select(C.norm_lower("product_category_name_english").alias("product_category_name_english"))
    return names.distinct().withColumn(
        "display_name", C.display_label("product_category_name_english", cfg.label_acronyms)
    )


def clean_category_translation(spark: SparkSession, raw_lookup: DataFrame, cfg: Settings) -> DataFrame:
    """The patched category lookup.

    Source rows are normalised and labelled; five misspelt English names are fixed
    (matched on the English name) and relabelled; fixed additions, including the
    ``unknown`` row, are appended. Patched and added rows carry ``is_manual_override = 1``.
    """
    fixes = F.create_map(*[F.lit(x) for pair in cfg.category_typo_fixes for x in pair])
    base = raw_lookup.select(
        C.norm_lower("product_category_name").alias("product_category_name"),
        C.norm_lower("product_category_name_english").alias("english_raw"),
    )
    fixed = F.try_element_at(fixes, F.col("english_raw"))
    patched = base.select(
        "product_category_name",
        F.coalesce(fixed, F.col("english_raw")).alias("product_category_name_english"),
        fixed.isNotNull().cast("int").alias("is_manual_override"),
    ).select(
        "product_category_name",
        "product_category_name_english",
        C.display_label("product_category_name_english", cfg.label_acronyms).alias("display_name"),
        "is_manual_override",
    )
    additions = spark.createDataFrame(
        [(s, e, d, 1) for s, e, d in cfg.category_additions],
        "product_category_name string, product_category_name_english string, display_name string, "
        "is_manual_override int",
    )
    return patched.unionByName(additions)


def resolve_categories(raw: DataFrame, lookup: DataFrame, cfg: Settings) -> DataFrame:
    """Raw product rows with their normalised source category and its English name and label.

    A NULL category becomes ``unknown``; a name missing from the lookup keeps its
    source name with English ``unknown``. The lookup is a fixed, small table, so
    AQE broadcasts it after checking its size.
    """
    named = raw.withColumn("raw_category", F.col("product_category_name")).withColumn(
        "product_category_name",
        F.coalesce(C.norm_lower("product_category_name"), F.lit(cfg.unknown_category)),
    )
    lk = lookup.select(
        "product_category_name",
        F.col("product_category_name_english").alias("category_name_english"),
        F.col("display_name").alias("category_display_name"),
    )
    joined = named.join(lk, "product_category_name", "left")
    return joined.withColumn(
        "category_name_english", F.coalesce("category_name_english", F.lit(cfg.unknown_category))
    ).withColumn("category_display_name", F.coalesce("category_display_name", F.lit(cfg.unknown_label)))


def clean_products(raw: DataFrame, lookup: DataFrame, cfg: Settings) -> DataFrame:
    """Typed products with the misspelt columns renamed and the category resolved."""
    missing_dims = F.lit(False)
    for c in DIMENSION_COLUMNS:
        missing_dims = missing_dims | F.col(c).isNull()
    resolved = resolve_categories(raw, lookup, cfg)
    return resolved.select(
        "product_id",
        "product_category_name",
        "category_name_english",
        "category_display_name",
        *[C.parse_int(src).alias(dst) for src, dst in PRODUCT_INTEGERS],
        missing_dims.cast("int").alias("flag_missing_dimensions"),
    )


REVIEW_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
)


def typed_reviews(raw: DataFrame) -> DataFrame:
    return raw.select(
        "review_id",
        "order_id",
        C.parse_int("review_score").alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        C.parse_ts("review_creation_date").alias("review_creation_date"),
        C.parse_ts("review_answer_timestamp").alias("review_answer_timestamp"),
    )


def dedupe_reviews(raw: DataFrame, columns: Sequence[str] = REVIEW_COLUMNS) -> DataFrame:
    """Exactly one review per order, with ``columns``: latest created, then latest answered, then smallest id.

    Done as a ``min_by`` aggregate rather than a window so the choice is combined
    map-side: an order with many reviews never lands whole in one task.
    """
    typed = typed_reviews(raw)
    never = F.lit(1 << 62)
    rank_key = F.struct(
        F.coalesce(-C.epoch_seconds("review_creation_date"), never).alias("c"),
        F.coalesce(-C.epoch_seconds("review_answer_timestamp"), never).alias("a"),
        F.col("review_id").alias("r"),
    )
    payload = F.struct(*[F.col(c) for c in columns if c != "order_id"])
    best = typed.groupBy("order_id").agg(F.min_by(payload, rank_key).alias("best"))
    return best.select(*[c if c == "order_id" else f"best.{c}" for c in columns])
