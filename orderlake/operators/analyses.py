"""Business analyses: trends, funnel, repeat behaviour, category, state and seller views.

Item lines are always reduced to the order grain (or the order-and-group grain)
before they meet order counts, so multi-item orders count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.config import Settings
from orderlake.functions import columns as C
from orderlake.operators.measures import month_of_date_key, year_of_date_key
from orderlake.operators.ranking import band_from_rank, global_rank
from orderlake.operators.star import item_order_keys, order_person
from orderlake.sources.storage import materialize


def monthly_trend(orders: DataFrame, items: DataFrame, cfg: Settings) -> DataFrame:
    per_order = items.groupBy("order_id").agg(F.sum("price").alias("order_gmv"))
    rows = (
        orders.filter(F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", "order_status", "order_purchase_timestamp")
        .join(per_order, "order_id", "left")
    )
    scope = C.in_scope("order_status", cfg)
    delivered = F.coalesce(F.col("order_status") == "delivered", F.lit(False))
    return rows.groupBy(C.month_label("order_purchase_timestamp").alias("month_label")).agg(
        F.count(F.lit(1)).cast("long").alias("all_orders"),
        F.count_if(scope).cast("long").alias("in_scope_orders"),
        C.zero_money(F.sum(F.when(scope, F.col("order_gmv")))).alias("in_scope_gmv"),
        C.zero_money(F.sum(F.when(delivered, F.col("order_gmv")))).alias("delivered_gmv"),
    )


def top_categories(fact_items: DataFrame, product_dim: DataFrame, k: int = 10) -> DataFrame:
    rows = fact_items.select("product_key", "price").join(
        product_dim.select("product_key", "product_category_name", "category_name_english"), "product_key"
    )
    per_cat = rows.groupBy("product_category_name").agg(
        C.sum_money("price").alias("gmv"), F.min("category_name_english").alias("category_name_english")
    )
    order = [F.col("gmv").desc(), F.col("product_category_name").asc()]
    top = per_cat.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_category_name",
        "category_name_english",
        "gmv",
    )


def year_splits(orders: DataFrame, cfg: Settings) -> DataFrame:
    rows = orders.filter(C.in_window("order_purchase_timestamp", cfg))
    return rows.rollup(F.year("order_purchase_timestamp").alias("year")).agg(
        F.count_if(C.in_scope("order_status", cfg)).cast("long").alias("in_scope_orders"),
        F.count(F.lit(1)).cast("long").alias("all_status_orders"),
    )


def _funnel_flags(orders: DataFrame, items: DataFrame, cfg: Settings) -> DataFrame:
    keys = item_order_keys(items).withColumn("has_items", F.lit(True))
    scope = C.in_scope("order_status", cfg)
    window = C.in_window("order_purchase_timestamp", cfg)
    return orders.join(keys, "order_id", "left").select(
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        scope.alias("s2"),
        (scope & window).alias("s3"),
        (scope & window & F.coalesce("has_items", F.lit(False))).alias("s4"),
    )


def order_funnel(orders: DataFrame, items: DataFrame, cfg: Settings) -> DataFrame:
    flags = _funnel_flags(orders, items, cfg)
    counts = flags.agg(
        F.count(F.lit(1)).alias("c1"),
        F.count_if("s2").alias("c2"),
        F.count_if("s3").alias("c3"),
        F.count_if("s4").alias("c4"),
    )
    def step(n: int, name: str, orders: str, previous: str | None) -> F.Column:
        dropped = F.col(previous) - F.col(orders) if previous else F.lit(0).cast("long")
        return F.struct(
            F.lit(n).alias("step"),
            F.lit(name).alias("step_name"),
            F.col(orders).alias("orders"),
            dropped.alias("dropped"),
        )

    steps = counts.select(
        F.explode(
            F.array(
                step(1, "all_orders", "c1", None),
                step(2, "in_scope", "c2", "c1"),
                step(3, "in_window", "c3", "c2"),
                step(4, "has_items", "c4", "c3"),
            )
        ).alias("s"),
        "c1",
    )
    return steps.select(
        F.col("s.step").cast("int").alias("step"),
        F.col("s.step_name").alias("step_name"),
        F.col("s.orders").cast("long").alias("orders"),
        F.col("s.dropped").cast("long").alias("dropped"),
        C.pct(F.col("s.orders"), F.col("c1")).alias("pct_of_all"),
    )


def funnel_dropouts(orders: DataFrame, items: DataFrame, cfg: Settings) -> DataFrame:
    flags = _funnel_flags(orders, items, cfg)
    lost_at = F.when(~F.col("s2"), F.lit("in_scope")).when(~F.col("s3"), F.lit("in_window")).when(
        ~F.col("s4"), F.lit("has_items")
    )
    detail = F.when(F.col("lost_at") == "in_window", C.month_label("order_purchase_timestamp")).otherwise(
        F.col("order_status")
    )
    lost = flags.withColumn("lost_at", lost_at).filter(F.col("lost_at").isNotNull())
    return lost.groupBy("lost_at", detail.alias("detail")).agg(F.count(F.lit(1)).cast("long").alias("orders"))


def repeat_rate_by_population(orders: DataFrame, customers: DataFrame, items: DataFrame, cfg: Settings) -> DataFrame:
    keys = item_order_keys(items).withColumn("has_items", F.lit(True))
    scope = C.in_scope("order_status", cfg)
    analytic = scope & C.in_window("order_purchase_timestamp", cfg) & F.coalesce("has_items", F.lit(False))
    rows = order_person(orders.join(keys, "order_id", "left"), customers)
    per_order = rows.groupBy("customer_unique_id", "order_id").agg(
        F.max(scope.cast("int")).alias("s"), F.max(analytic.cast("int")).alias("a")
    )
    per_person = per_order.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n_all"), F.sum("s").alias("n_scope"), F.sum("a").alias("n_analytic")
    )
    agg = per_person.agg(
        *[
            expr
            for name in ("all", "scope", "analytic")
            for expr in (
                F.count_if(F.col(f"n_{name}") >= 1).alias(f"p_{name}"),
                F.count_if(F.col(f"n_{name}") >= 2).alias(f"r_{name}"),
            )
        ]
    )
    def population(name: str, key: str) -> F.Column:
        return F.struct(
            F.lit(name).alias("population"),
            F.col(f"p_{key}").alias("people"),
            F.col(f"r_{key}").alias("repeaters"),
        )

    rows = agg.select(
        F.explode(F.array(population("all", "all"), population("in_scope", "scope"), population("analytic", "analytic"))).alias("r")
    )
    return rows.select(
        F.col("r.population").alias("population"),
        F.col("r.people").cast("long").alias("people"),
        F.col("r.repeaters").cast("long").alias("repeaters"),
        C.pct(F.col("r.repeaters"), F.col("r.people")).alias("repeat_rate_pct"),
    )


def orders_per_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    per_person = order_person(orders.select("order_id", "customer_id"), customers).groupBy(
        "customer_unique_id"
    ).agg(F.countDistinct("order_id").alias("order_count"))
    return per_person.groupBy(F.col("order_count").cast("long").alias("order_count")).agg(
        F.count(F.lit(1)).cast("long").alias("people")
    )


def new_vs_returning(fact: DataFrame) -> DataFrame:
    per_person = fact.groupBy(C.month_label("order_purchase_timestamp").alias("month_label"), "customer_unique_id").agg(
        F.max(F.col("is_first_order") == 1).alias("new"), F.max(F.col("customer_order_seq") > 1).alias("again")
    )
    return per_person.groupBy("month_label").agg(
        F.count_if(F.col("new")).cast("long").alias("new_customers"),
        F.count_if(F.col("again")).cast("long").alias("returning_customers"),
    )


def like_for_like_yoy(fact: DataFrame, fact_items: DataFrame, calendar: DataFrame) -> DataFrame:
    # Calendar days of the compared months: a few hundred rows per year, safe to broadcast.
    days = calendar.filter(F.col("is_jan_aug") == 1).select("date_key", "year")
    orders = fact.join(F.broadcast(days), "date_key", "inner").groupBy("year").agg(
        F.count(F.lit(1)).cast("long").alias("orders")
    )
    gmv = fact_items.join(F.broadcast(days), "date_key", "inner").groupBy("year").agg(C.sum_money("price").alias("gmv"))
    cur = orders.join(gmv, "year", "full_outer").select(
        "year", C.zero_money(F.col("gmv")).alias("gmv"), F.coalesce("orders", F.lit(0)).cast("long").alias("orders")
    ).withColumn("aov", C.ratio(F.col("gmv"), F.col("orders")))
    prev = cur.select(
        (F.col("year") + 1).alias("year"),
        F.col("gmv").alias("prior_gmv"),
        F.col("orders").alias("prior_orders"),
        F.col("aov").alias("prior_aov"),
    )
    rows = cur.join(prev, "year", "left")
    return rows.select(
        "year",
        "gmv",
        "orders",
        "aov",
        "prior_gmv",
        "prior_orders",
        C.ratio(F.col("gmv") - F.col("prior_gmv"), F.col("prior_gmv")).alias("gmv_growth"),
        C.ratio(F.col("orders") - F.col("prior_orders"), F.col("prior_orders")).alias("orders_growth"),
        F.try_divide(F.col("aov") - F.col("prior_aov"), F.col("prior_aov")).alias("aov_growth"),
    )


def _with_prior_year(df: DataFrame, member: str) -> DataFrame:
    """Add the same member's GMV of the year before; a NULL member is a group of its own."""
    prior = df.select(
        F.col(member).alias("__prior_member"), (F.col("year") + 1).alias("__prior_year"), F.col("gmv").alias("prior_gmv")
    )
    same = df[member].eqNullSafe(prior["__prior_member"]) & (df["year"] == prior["__prior_year"])
    rows = df.join(prior, same, "left").drop("__prior_member", "__prior_year")
    return rows.withColumn("yoy_change", C.ratio(F.col("gmv") - F.col("prior_gmv"), F.col("prior_gmv")))


def revenue_by_category_year(fact_items: DataFrame, product_dim: DataFrame) -> DataFrame:
    rows = fact_items.select("product_key", "date_key", "price").join(
        product_dim.select("product_key", "category_name_english"), "product_key"
    )
    agg = rows.groupBy("category_name_english", year_of_date_key().alias("year")).agg(C.sum_money("price").alias("gmv"))
    return _with_prior_year(agg, "category_name_english").select(
        "category_name_english", "year", "gmv", "prior_gmv", "yoy_change"
    )


def revenue_by_state_year(fact_items: DataFrame, customer_dim: DataFrame) -> DataFrame:
    rows = fact_items.select("customer_key", "order_key", "date_key", "price").join(
        customer_dim.select("customer_key", "customer_state"), "customer_key"
    )
    agg = rows.groupBy("customer_state", year_of_date_key().alias("year")).agg(
        C.sum_money("price").alias("gmv"), F.countDistinct("order_key").cast("long").alias("orders")
    )
    return _with_prior_year(agg, "customer_state").select(
        "customer_state", "year", "gmv", "orders", "prior_gmv", "yoy_change"
    )


def order_grain_metrics(fact_items: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group of an item attribute: orders, and review and late means counting each order once."""
    per_order = fact_items.groupBy(*by, "order_key").agg(
        F.max("review_score").alias("review_score"),
        F.max("is_late").alias("is_late"),
        F.sum("price").alias("price"),
    )
    return per_order.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.avg("review_score").cast("double").alias("avg_review_score"),
        F.avg("is_late").cast("double").alias("late_rate"),
        C.sum_money("price").alias("revenue"),
    )


def review_by_category(fact_items: DataFrame, product_dim: DataFrame) -> DataFrame:
    rows = fact_items.join(product_dim.select("product_key", "category_name_english"), "product_key")
    return order_grain_metrics(rows, ["category_name_english"]).select(
        "category_name_english", "orders", "avg_review_score", "late_rate"
    )


def seller_scorecard(fact_items: DataFrame, seller_dim: DataFrame, cfg: Settings) -> DataFrame:
    """Per seller measures and a revenue decile from an exact distributed rank.

    The per-order reduction is a partial aggregate, so the hot seller's lines are
    combined map-side before the shuffle.
    """
    metrics = order_grain_metrics(fact_items, ["seller_key"])
    rows = metrics.join(seller_dim.select("seller_key", "seller_id", "seller_state"), "seller_key")
    ranked = global_rank(rows, [F.col("revenue").asc(), F.col("seller_id").asc()], "revenue_rank")
    n = ranked.count()
    return ranked.select(
        "seller_id",
        "seller_state",
        "revenue",
        "orders",
        "avg_review_score",
        "late_rate",
        band_from_rank(F.col("revenue_rank"), F.lit(n), cfg.seller_bands, highest_first=False).alias(
            "revenue_decile"
        ),
    )


def review_coverage(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("is_late").agg(F.count(F.lit(1)).alias("orders"), F.count("review_score").alias("reviewed"))
    return agg.select(
        "is_late",
        F.col("orders").cast("long"),
        F.col("reviewed").cast("long"),
        (F.col("orders") - F.col("reviewed")).cast("long").alias("unreviewed"),
        C.pct(F.col("reviewed"), F.col("orders")).alias("reviewed_pct"),
    )


def state_scope(customer_dim: DataFrame, states: Sequence[str]) -> DataFrame:
    """The customers a state-scoped reader may see: a data filter that reaches both facts."""
    return customer_dim.filter(F.col("customer_state").isin(*states)).select("customer_key", "customer_state")


def state_scoped_kpis(
    spark: SparkSession, fact: DataFrame, fact_items: DataFrame, customer_dim: DataFrame, states: Sequence[str]
) -> DataFrame:
    scope = state_scope(customer_dim, states)
    orders = fact.join(scope, "customer_key").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("is_late") == 1).alias("late_orders")
    )
    items = fact_items.join(scope, "customer_key").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("items"), C.sum_money("price").alias("gmv")
    )
    wanted = spark.createDataFrame([(s,) for s in states], "customer_state string")
    rows = wanted.join(orders, "customer_state", "left").join(items, "customer_state", "left")
    return rows.select(
        "customer_state",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        C.zero_money(F.col("gmv")).alias("gmv"),
        F.coalesce("late_orders", F.lit(0)).cast("long").alias("late_orders"),
    )


def order_detail(
    fact: DataFrame,
    fact_items: DataFrame,
    customer_dim: DataFrame,
    product_dim: DataFrame,
    seller_dim: DataFrame,
    where: F.Column | None = None,
) -> DataFrame:
    """Drill through from selected fact orders (default: late and scored 1) to their item lines."""
    cond = where if where is not None else (F.col("is_late") == 1) & (F.col("review_score") == 1)
    chosen = fact.filter(cond).select("order_key", "order_purchase_timestamp", "delivery_days")
    rows = (
        fact_items.join(chosen, "order_key", "inner")
        .join(customer_dim.select("customer_key", "customer_state"), "customer_key", "left")
        .join(product_dim.select("product_key", "category_name_english"), "product_key", "left")
        .join(seller_dim.select("seller_key", "seller_state"), "seller_key", "left")
    )
    return rows.select(
        "order_id",
        "order_item_id",
        "order_purchase_timestamp",
        "customer_state",
        "category_name_english",
        "seller_id",
        "seller_state",
        "price",
        "freight_value",
        "delivery_days",
    )


# ---------------------------------------------------------------- baskets and shipments

def category_pairs(fact_items: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Categories bought in one order: orders with both, with each, and how much more often than chance.

    Each basket counts its pairs, its categories and itself in one pass, so the item fact is
    never joined to itself. A basket has at most as many categories as the lookup.
    """
    lines = fact_items.select("order_key", "product_key").join(product_dim.select("product_key", "category_name_english"), "product_key")
    baskets = lines.groupBy("order_key").agg(F.array_sort(F.collect_set("category_name_english")).alias("held"))
    name = lambda x: x.cast("string")
    pair = lambda a, b: F.struct(name(a).alias("category_a"), name(b).alias("category_b"))
    after = lambda a, i: F.transform(F.slice("held", i + 2, F.size("held")), lambda b: pair(a, b))
    counted = F.concat(
        F.flatten(F.transform("held", after)), F.transform("held", lambda a: pair(a, F.lit(None))), F.array(pair(F.lit(None), F.lit(None)))
    )
    counts = materialize(baskets.select(F.inline(counted)).groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("orders")))
    singles = counts.filter("category_a IS NOT NULL AND category_b IS NULL")
    all_orders = counts.filter("category_a IS NULL").select("orders").scalar()
    of = lambda side: singles.select(F.col("category_a").alias(f"category_{side}"), F.col("orders").alias(f"orders_{side}"))
    pairs = counts.filter("category_b IS NOT NULL").join(of("a"), "category_a").join(of("b"), "category_b")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("category_a", "category_b", "orders", "orders_a", "orders_b", (F.col("orders") * all_orders / by_chance).alias("lift"))


def shipping_distance(
    fact: DataFrame, fact_items: DataFrame, seller_dim: DataFrame, customers: DataFrame, centroids: DataFrame, step_km: int = 250
) -> DataFrame:
    """Freight, delivery time and late share of shipments by the distance from seller to customer.

    A shipment is what one seller sends for one order. It goes to the address given for that
    order, which need not be the person's latest. The distance is NULL if either zip has no centroid.
    """
    shipments = fact_items.groupBy("order_key", "seller_key").agg(F.sum("freight_value").alias("freight"))
    place = centroids.select(
        F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"), F.col("geolocation_lat_avg").alias("to_lat"), F.col("geolocation_lng_avg").alias("to_lng")
    )
    address = customers.select("customer_id", "customer_zip_code_prefix").join(place, "customer_zip_code_prefix").select("customer_id", "to_lat", "to_lng")
    orders = fact.select("order_key", "customer_id", "delivery_days", "is_late").join(address, "customer_id", "left")
    sellers = seller_dim.select("seller_key", F.col("geolocation_lat").alias("from_lat"), F.col("geolocation_lng").alias("from_lng"))
    rows = shipments.join(orders, "order_key").join(sellers, "seller_key", "left")
    distance = C.distance_km("from_lat", "from_lng", "to_lat", "to_lng")
    mean = lambda c: C.ratio(F.sum(c), F.count(c))
    return rows.groupBy((F.floor(distance / step_km) * step_km).cast("int").alias("distance_km_from")).agg(
        F.count(F.lit(1)).alias("shipments"),
        mean("freight").alias("avg_freight"),
        mean("delivery_days").alias("avg_delivery_days"),
        mean("is_late").alias("late_rate"),
    )
