"""Population rules and the star schema: calendar, customer, product and seller
dimensions, the order and item facts, and the table of excluded orders.

Order children (items, payments, reviews) are aggregated to the order grain
before any join, so no order measure is multiplied by its item or payment count.
All joins on ``order_id`` share one hash partitioning, which Spark reuses across
the chain instead of re-shuffling for each child.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.config import Settings
from orderlake.functions import columns as C
from orderlake.operators.cleaning import ORDER_TIMES
from orderlake.operators.ranking import global_rank, with_sum_before
from orderlake.sources.storage import materialize


# ---------------------------------------------------------------- populations

def in_scope_orders(orders: DataFrame, cfg: Settings) -> DataFrame:
    return orders.filter(C.in_scope("order_status", cfg))


def population_orders(orders: DataFrame, cfg: Settings) -> DataFrame:
    """Cleaned orders in scope and purchased inside the half-open window (all columns)."""
    return orders.filter(C.in_scope("order_status", cfg) & C.in_window("order_purchase_timestamp", cfg))


def item_order_keys(items: DataFrame) -> DataFrame:
    """Distinct order ids that have at least one item line."""
    return items.select("order_id").distinct()


def order_population(orders: DataFrame, items: DataFrame, cfg: Settings) -> DataFrame:
    pop = population_orders(orders, cfg)
    keys = item_order_keys(items).withColumn("has_items", F.lit(1))
    return pop.join(keys, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        F.coalesce("has_items", F.lit(0)).cast("int").alias("has_items"),
    )


def excluded_orders(orders: DataFrame, cfg: Settings) -> DataFrame:
    """Every cleaned order outside the population, with the first reason that excludes it."""
    scope_ok = C.in_scope("order_status", cfg)
    ts = F.col("order_purchase_timestamp")
    out_of_window = (ts < C.ts_lit(cfg.window_start)) | (ts >= C.ts_lit(cfg.window_end))
    reason = (
        F.when(~scope_ok, F.lit("out_of_scope_status"))
        .when(F.coalesce(out_of_window, F.lit(False)), F.lit("out_of_window"))
        .otherwise(F.lit("unclassified"))
    )
    kept = scope_ok & C.in_window("order_purchase_timestamp", cfg)
    return orders.filter(~kept).select(
        "order_id", "order_status", "order_purchase_timestamp", reason.alias("exclusion_reason")
    )


def order_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with the person behind them (``customer_unique_id`` of the order's customer row).

    The customer table has one row per order; should a customer id repeat, the
    smallest person id is taken so an order never doubles.
    """
    people = customers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("customer_unique_id"))
    return orders.join(people, "customer_id", "inner")


# ---------------------------------------------------------------- calendar

def dim_date(spark: SparkSession, cfg: Settings) -> DataFrame:
    """One row per day of the calendar range, with in-window and like-for-like flags."""
    start = min(cfg.calendar_start, cfg.window_start.date())
    end = max(cfg.calendar_end, cfg.window_end.date())
    days = (end - start).days + 1
    d = F.date_add(C.date_lit(start), F.col("id").cast("int"))
    base = spark.range(0, days, 1, 1).select(d.alias("full_date"))
    ws, we = C.date_lit(cfg.window_start.date()), C.date_lit(cfg.window_end.date())
    in_window = (F.col("full_date") >= ws) & (F.col("full_date") < we)
    return base.select(
        F.date_format("full_date", "yyyyMMdd").cast("int").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        (F.year("full_date") * 100 + F.month("full_date")).alias("year_month_key"),
        F.date_format("full_date", "yyyy-MM").alias("month_label"),
        F.trunc("full_date", "month").alias("month_start_date"),
        F.weekofyear("full_date").alias("week_of_year"),
        (F.weekday("full_date") + 1).alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        in_window.cast("int").alias("is_in_window"),
        (in_window & (F.month("full_date") <= F.lit(cfg.like_for_like_last_month))).cast("int").alias("is_jan_aug"),
    )


def date_key(ts: str) -> F.Column:
    return F.date_format(F.col(ts), "yyyyMMdd").cast("int")


# ---------------------------------------------------------------- dimensions

def _with_centroid(df: DataFrame, zip_col: str, centroids: DataFrame) -> DataFrame:
    geo = centroids.select(
        F.col("geolocation_zip_code_prefix").alias(zip_col),
        F.col("geolocation_lat_avg").alias("geolocation_lat"),
        F.col("geolocation_lng_avg").alias("geolocation_lng"),
    )
    joined = df.join(geo, zip_col, "left")
    missing = F.col("geolocation_lat").isNull() | F.col("geolocation_lng").isNull()
    return joined.withColumn("coordinates_missing", missing.cast("int"))


def dim_customer(orders: DataFrame, customers: DataFrame, centroids: DataFrame, cfg: Settings) -> DataFrame:
    """One row per person with a population order, addressed as on their latest population order.

    The latest order is chosen with ``min_by`` (latest time, then smallest customer id),
    an aggregate that combines map-side, so a person with very many orders is not
    gathered into one task.
    """
    pop = population_orders(orders, cfg).select("order_id", "customer_id", "order_purchase_timestamp")
    rows = pop.join(customers, "customer_id", "inner")
    pick = F.struct(
        (-C.epoch_seconds("order_purchase_timestamp")).alias("t"), F.col("customer_id").alias("c")
    )
    address = F.struct("customer_zip_code_prefix", "customer_city", "customer_state")
    latest = rows.groupBy("customer_unique_id").agg(F.min_by(address, pick).alias("a"))
    people = latest.select(
        "customer_unique_id",
        "a.customer_zip_code_prefix",
        "a.customer_city",
        "a.customer_state",
    )
    keyed = global_rank(people, [F.col("customer_unique_id").asc()], "customer_key")
    with_geo = _with_centroid(keyed, "customer_zip_code_prefix", centroids)
    return with_geo.select(
        "customer_key",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "geolocation_lat",
        "geolocation_lng",
        "coordinates_missing",
    )


def population_items(items: DataFrame, orders: DataFrame, cfg: Settings) -> DataFrame:
    pop_ids = population_orders(orders, cfg).select("order_id")
    return items.join(pop_ids, "order_id", "left_semi")


def sold_by(items: DataFrame, orders: DataFrame, cfg: Settings) -> DataFrame:
    """Which seller sold which product in a population order, each pair once."""
    return population_items(items, orders, cfg).select("product_id", "seller_id").distinct()


def dim_product(products: DataFrame, sold: DataFrame) -> DataFrame:
    kept = products.join(sold.select("product_id"), "product_id", "left_semi")
    keyed = global_rank(kept, [F.col("product_id").asc()], "product_key")
    return keyed.select("product_key", *products.columns)


def dim_seller(sellers: DataFrame, centroids: DataFrame, sold: DataFrame) -> DataFrame:
    kept = sellers.join(sold.select("seller_id"), "seller_id", "left_semi")
    keyed = global_rank(kept, [F.col("seller_id").asc()], "seller_key")
    with_geo = _with_centroid(keyed, "seller_zip_code_prefix", centroids)
    return with_geo.select(
        "seller_key",
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
        "geolocation_lat",
        "geolocation_lng",
        "coordinates_missing",
    )


# ---------------------------------------------------------------- per-order measures

def item_rollup(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("item_count"),
        F.countDistinct("seller_id").cast("int").alias("seller_count"),
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    return payments.groupBy("order_id").agg(F.sum("payment_value").cast("decimal(18,2)").alias("payment_total"))


def order_rollups(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Item count, distinct sellers and payment total per cleaned order, each aggregated alone."""
    base = orders.select("order_id")
    out = base.join(item_rollup(items), "order_id", "left").join(payment_rollup(payments), "order_id", "left")
    return out.select(
        "order_id",
        F.coalesce("item_count", F.lit(0)).cast("int").alias("item_count"),
        F.coalesce("seller_count", F.lit(0)).cast("int").alias("seller_count"),
        "payment_total",
    )


#: People with more orders have them numbered day by day, in many tasks.
MANY_ORDERS = 10_000


def order_history(orders: DataFrame, customers: DataFrame, cfg: Settings, many: int = MANY_ORDERS) -> DataFrame:
    """Each person's in-scope orders over all history with their time, numbered by it and then by order id.

    The orders of one person are numbered together, so each order is moved to its person just
    once. Only the orders of people with more than ``many`` are spread over their days; the
    customer table, with its row per order, tells who they are.
    """
    history = in_scope_orders(orders, cfg).filter(F.col("order_purchase_timestamp").isNotNull())
    rows = order_person(history.select("order_id", "customer_id", "order_purchase_timestamp"), customers).drop("customer_id")
    person, order = "customer_unique_id", [F.col("order_purchase_timestamp").asc(), F.col("order_id").asc()]
    numbered = lambda df: df.withColumn("earlier", F.row_number().over(Window.partitionBy(person).orderBy(*order)) - 1)
    busy = customers.groupBy(person).agg(F.count("*").alias("orders")).filter(F.col("orders") > many).select(person)
    if busy.isEmpty():
        counted = numbered(rows)
    else:
        spread = rows.join(busy, person, "left_semi")
        spread = with_sum_before(spread, F.lit(1), order, F.to_date("order_purchase_timestamp"), "earlier", [person])
        counted = numbered(rows.join(busy, person, "left_anti")).unionByName(spread)
    return counted.select(
        "order_id",
        person,
        "order_purchase_timestamp",
        (F.col("earlier") + 1).cast("int").alias("customer_order_seq"),
        (F.col("earlier") == 0).cast("int").alias("is_first_order"),
    )


def order_sequence(history: DataFrame) -> DataFrame:
    """The number of each order in its person's history."""
    return history.select("order_id", "customer_unique_id", "customer_order_seq", "is_first_order")


def delivery_days_col() -> F.Column:
    p, d = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    return F.when(d >= p, C.floor_days_between(p, d)).cast("int")


def is_late_col() -> F.Column:
    d = F.col("order_delivered_customer_date")
    measurable = (F.col("order_status") == "delivered") & d.isNotNull()
    late = F.when(F.to_date(d) > F.to_date(F.col("order_estimated_delivery_date")), 1).otherwise(0)
    return F.when(F.coalesce(measurable, F.lit(False)), late).cast("int")


def delivery_outcomes(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", delivery_days_col().alias("delivery_days"), is_late_col().alias("is_late"))


# ---------------------------------------------------------------- facts

FACT_ORDER_COLUMNS = (
    "order_key",
    "customer_key",
    "date_key",
    "customer_unique_id",
    "order_id",
    "customer_id",
    "order_status",
    *ORDER_TIMES,
    "delivery_days",
    "is_late",
    "review_score",
    "payment_total",
    "item_count",
    "seller_count",
    "customer_order_seq",
    "is_first_order",
)


def fact_orders(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    customer_dim: DataFrame,
    history: DataFrame,
    cfg: Settings,
) -> DataFrame:
    """One row per population order that has a customer row.

    People and keys are found for the narrow rows of the order history; the whole orders
    are moved once, to their children.
    """
    bought = history.filter(C.in_window("order_purchase_timestamp", cfg)).drop("order_purchase_timestamp")
    kept = bought.join(customer_dim.select("customer_unique_id", "customer_key"), "customer_unique_id", "inner")
    keyed = global_rank(kept, [F.col("order_id").asc()], "order_key")
    rows = (
        population_orders(orders, cfg)
        .join(keyed, "order_id", "inner")
        .join(reviews.select("order_id", "review_score"), "order_id", "left")
        .join(item_rollup(items), "order_id", "left")
        .join(payment_rollup(payments), "order_id", "left")
        .withColumn("date_key", date_key("order_purchase_timestamp"))
        .withColumn("delivery_days", delivery_days_col())
        .withColumn("is_late", is_late_col())
        .withColumn("item_count", F.coalesce("item_count", F.lit(0)).cast("int"))
        .withColumn("seller_count", F.coalesce("seller_count", F.lit(0)).cast("int"))
    )
    return rows.select(*FACT_ORDER_COLUMNS)


#: Orders whose lines are counted together when item keys are dealt: two to this power.
ORDER_RANGE_BITS = 16

FACT_ITEM_COLUMNS = (
    "order_item_key",
    "order_key",
    "product_key",
    "seller_key",
    "customer_key",
    "date_key",
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
    "flag_shipping_limit_anomaly",
    "is_late",
    "review_score",
    "order_status",
)


def _keyed_pairs(sold: DataFrame, product_dim: DataFrame, seller_dim: DataFrame) -> DataFrame:
    """The sold pairs of product and seller with both keys, which are NULL where a dimension lacks them."""
    return sold.join(product_dim.select("product_id", "product_key"), "product_id", "left").join(
        seller_dim.select("seller_id", "seller_key"), "seller_id", "left"
    )


def _with_lines_before(orders: DataFrame, items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``lines_before``, the number of item lines that earlier orders have in the item fact.

    An order has its ``item_count`` lines there, save for pairs that aren't in the dimensions just
    once. Those are rare, so only their lines are looked up.
    """
    pair = ["product_id", "seller_id"]
    found = F.count_if(F.col("product_key").isNotNull() & F.col("seller_key").isNotNull())
    odd = materialize(pairs.groupBy(*pair).agg((found - 1).alias("more")).filter("more != 0"))
    lines = orders.withColumn("lines", F.col("item_count").cast("long"))
    if not odd.isEmpty():
        named = odd.select(*(F.col(c).alias(f"odd_{c}") for c in pair), "more")
        is_odd = F.col("product_id").eqNullSafe(F.col("odd_product_id")) & F.col("seller_id").eqNullSafe(F.col("odd_seller_id"))
        more = items.join(named, is_odd).groupBy("order_id").agg(F.sum("more").alias("more"))
        lines = lines.join(more, "order_id", "left").withColumn("lines", F.col("lines") + F.coalesce("more", F.lit(0)))
    range_of_orders = F.shiftright("order_key", ORDER_RANGE_BITS)
    counted = with_sum_before(lines, F.col("lines"), [F.col("order_key").asc()], range_of_orders, "lines_before")
    return counted.select(*orders.columns, "lines_before")


def fact_order_items(
    items: DataFrame, fact: DataFrame, product_dim: DataFrame, seller_dim: DataFrame, sold: DataFrame
) -> DataFrame:
    """One row per item line of a fact order whose product and seller are in the dimensions.

    ``sold`` names the pairs of product and seller that the lines of fact orders have. Each pair
    gets its two keys first, so whole lines are moved just twice: to their pair and to their
    order, where they are numbered from the number of lines that earlier orders have.
    """
    order_attrs = fact.select(
        "order_id", "order_key", "customer_key", "date_key", "is_late", "review_score", "order_status", "item_count"
    )
    pairs = materialize(_keyed_pairs(sold, product_dim, seller_dim))
    rows = items.join(pairs.filter("product_key IS NOT NULL AND seller_key IS NOT NULL"), ["product_id", "seller_id"]).join(
        _with_lines_before(order_attrs, items, pairs), "order_id"
    )
    line = F.row_number().over(Window.partitionBy("order_id", "order_key").orderBy(F.col("order_item_id").asc_nulls_first()))
    return rows.withColumn("order_item_key", F.col("lines_before") + line).select(*FACT_ITEM_COLUMNS)
