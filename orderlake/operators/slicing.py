"""Report measures sliced by any dimension attributes, the way a report user groups and filters them.

``by`` names the attributes to group on; ``where`` maps attributes to the value
(or list of values) to keep, like report slicers. Attributes may come from the
customer, date, product or seller dimension, or be the order status.

Customer, date and status attributes reach both facts. Product and seller
attributes exist only on item lines, so they cannot filter the order fact
directly. Under such a slice an order counts once for every slice value it has
item lines in: order measures are taken over the distinct (slice, order) pairs of
the item fact, joined back to the order fact. Average order value by category is
then the category's GMV over the orders that bought in that category, not over
all orders.

Every count is a two-level aggregation (first on slice and key, then on slice),
so a slice value holding a large share of the rows is spread over many tasks.
Dimensions are joined on their surrogate keys with only the needed columns, and
the planner broadcasts them only when their measured size allows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.config import Settings
from orderlake.functions import columns as C

CUSTOMER_ATTRIBUTES = ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")
DATE_ATTRIBUTES = (
    "full_date",
    "year",
    "quarter",
    "month",
    "month_name",
    "year_month_key",
    "month_label",
    "week_of_year",
    "day_of_week",
    "day_name",
)
PRODUCT_ATTRIBUTES = ("product_id", "product_category_name", "category_name_english", "category_display_name")
SELLER_ATTRIBUTES = ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
ORDER_ATTRIBUTES = ("order_status",)


@dataclass(frozen=True)
class Star:
    fact_orders: DataFrame
    fact_order_items: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_seller: DataFrame
    dim_date: DataFrame


def _dimension(name: str) -> str:
    for dim, attrs in (
        ("customer", CUSTOMER_ATTRIBUTES),
        ("date", DATE_ATTRIBUTES),
        ("product", PRODUCT_ATTRIBUTES),
        ("seller", SELLER_ATTRIBUTES),
        ("order", ORDER_ATTRIBUTES),
    ):
        if name in attrs:
            return dim
    raise ValueError(f"unknown slice attribute: {name}")


def _needed(by: Sequence[str], where: Mapping[str, object]) -> list[str]:
    names = list(dict.fromkeys([*by, *where]))
    for n in names:
        _dimension(n)
    return names


def is_item_slice(by: Sequence[str], where: Mapping[str, object] | None = None) -> bool:
    """True when a product or seller attribute takes part, so orders are counted from item lines."""
    return any(_dimension(n) in ("product", "seller") for n in _needed(by, where or {}))


def _attach(fact: DataFrame, names: Sequence[str], star: Star) -> DataFrame:
    """The fact with the named dimension attributes joined on by surrogate key."""
    joins = (
        ("customer", star.dim_customer, "customer_key"),
        ("date", star.dim_date, "date_key"),
        ("product", star.dim_product, "product_key"),
        ("seller", star.dim_seller, "seller_key"),
    )
    out = fact
    for dim, table, key in joins:
        cols = [n for n in names if _dimension(n) == dim and n not in fact.columns]
        if cols:
            # A left join keeps fact rows whose key has no dimension row; their attributes are NULL.
            out = out.join(table.select(key, *cols), key, "left")
    return out


def _filter(df: DataFrame, where: Mapping[str, object]) -> DataFrame:
    for name, value in where.items():
        if isinstance(value, (list, tuple, set, frozenset)):
            df = df.filter(F.col(name).isin(list(value)))
        elif value is None:
            df = df.filter(F.col(name).isNull())
        else:
            df = df.filter(F.col(name) == F.lit(value))
    return df


def _join_on(left: DataFrame, right: DataFrame, by: Sequence[str], how: str) -> DataFrame:
    """Join two per-slice aggregates on ``by``, treating NULL slice values as equal."""
    if not by:
        # Both sides are single-row totals; a constant key joins them.
        one = "__one"
        return left.withColumn(one, F.lit(1)).join(right.withColumn(one, F.lit(1)), one, how).drop(one)
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in by], *[c for c in right.columns if c not in by])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"__r_{c}"]) for c in by])
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in by])


def sliced_items(star: Star, by: Sequence[str], where: Mapping[str, object] | None = None) -> DataFrame:
    """Item lines inside the slice, carrying the ``by`` attributes."""
    where = dict(where or {})
    names = _needed(by, where)
    return _filter(_attach(star.fact_order_items, names, star), where)


def sliced_orders(star: Star, by: Sequence[str], where: Mapping[str, object] | None = None) -> DataFrame:
    """Order-fact rows inside the slice with the ``by`` attributes: one row per order and slice value."""
    where = dict(where or {})
    names = _needed(by, where)
    if not is_item_slice(by, where):
        return _filter(_attach(star.fact_orders, names, star), where)
    pairs = sliced_items(star, by, where).select(*by, "order_key").distinct()
    orders = star.fact_orders.select(*[c for c in star.fact_orders.columns if c not in by])
    return pairs.join(orders, "order_key", "inner")


def sales_kpis(star: Star, by: Sequence[str] = (), where: Mapping[str, object] | None = None) -> DataFrame:
    """Total GMV, orders, items, AOV, items per order, freight and customer-paid total per slice."""
    by = list(by)
    orders = sliced_orders(star, by, where).groupBy(*by).agg(F.count(F.lit(1)).alias("total_orders"))
    items = sliced_items(star, by, where).groupBy(*by).agg(
        C.sum_money("price").alias("total_gmv"),
        F.count(F.lit(1)).alias("total_items"),
        C.sum_money("freight_value").alias("freight_charged"),
    )
    rows = _join_on(orders, items, by, "left")
    return rows.select(
        *by,
        "total_gmv",
        F.col("total_orders").cast("long"),
        F.coalesce("total_items", F.lit(0)).cast("long").alias("total_items"),
        C.ratio(F.col("total_gmv"), F.col("total_orders")).alias("aov"),
        C.ratio(F.coalesce("total_items", F.lit(0)), F.col("total_orders")).alias("items_per_order"),
        "freight_charged",
        (F.coalesce("total_gmv", F.lit(0)) + F.coalesce("freight_charged", F.lit(0))).cast("decimal(28,2)").alias(
            "total_customer_paid"
        ),
    )


def delivery_kpis(star: Star, by: Sequence[str] = (), where: Mapping[str, object] | None = None) -> DataFrame:
    """Average delivery days, late orders, measurable orders and late rate per slice."""
    by = list(by)
    agg = sliced_orders(star, by, where).groupBy(*by).agg(
        F.avg("delivery_days").cast("double").alias("avg_delivery_days"),
        F.count_if(F.col("is_late") == 1).alias("late_orders"),
        F.count("is_late").alias("measurable_orders"),
    )
    return agg.select(
        *by,
        "avg_delivery_days",
        F.col("late_orders").cast("long"),
        F.col("measurable_orders").cast("long"),
        C.ratio(F.col("late_orders"), F.col("measurable_orders")).alias("late_rate"),
    )


def review_kpis(star: Star, by: Sequence[str] = (), where: Mapping[str, object] | None = None) -> DataFrame:
    """Average review score overall, for late and for on-time orders, and the gap, per slice."""
    by = list(by)
    score = F.col("review_score")
    agg = sliced_orders(star, by, where).groupBy(*by).agg(
        F.avg(score).cast("double").alias("avg_review_score"),
        F.avg(F.when(F.col("is_late") == 1, score)).cast("double").alias("avg_review_late"),
        F.avg(F.when(F.col("is_late") == 0, score)).cast("double").alias("avg_review_on_time"),
    )
    return agg.withColumn("late_review_gap", F.col("avg_review_late") - F.col("avg_review_on_time"))


def customer_kpis(star: Star, by: Sequence[str] = (), where: Mapping[str, object] | None = None) -> DataFrame:
    """Unique customers, customers with more than one order inside the slice, and the repeat rate."""
    by = list(by)
    per_person = sliced_orders(star, by, where).groupBy(*by, "customer_key").agg(F.count(F.lit(1)).alias("n"))
    agg = per_person.groupBy(*by).agg(
        F.count(F.lit(1)).alias("unique_customers"), F.count_if(F.col("n") > 1).alias("repeat_customers")
    )
    return agg.select(
        *by,
        F.col("unique_customers").cast("long"),
        F.col("repeat_customers").cast("long"),
        C.ratio(F.col("repeat_customers"), F.col("unique_customers")).alias("repeat_rate"),
    )


def growth(
    star: Star, by: Sequence[str], cfg: Settings, where: Mapping[str, object] | None = None
) -> DataFrame:
    """GMV and orders of every month of the window per slice value, with the growth measures inside each slice.

    ``gmv_ytd`` runs from January, ``gmv_rolling_12m`` over twelve calendar months,
    ``yoy_change`` compares with the same month a year earlier and ``mom_change`` the orders
    with those of the month before; both changes are NULL where there is nothing to compare with.
    A slice value without orders has no rows. NULL is a slice value of its own.

    Months without sales are filled in by adding a zero to every month of each slice value, so
    the calendar costs no join and each window holds one slice value's months only.
    """
    start, end = (t.year * 12 + t.month - 1 for t in (cfg.window_start, cfg.window_end - dt.timedelta(microseconds=1)))
    day = F.col("date_key")  # such as 20170131
    month = (F.floor(day / 10000) * 12 + F.floor(day / 100) % 100 - 1).cast("int").alias("month")
    orders = sliced_orders(star, by, where).groupBy(*by, month).agg(F.count(F.lit(1)).alias("orders"))
    items = sliced_items(star, by, where).groupBy(*by, month).agg(C.sum_money("price").alias("gmv"))
    calendar = orders.select(*by).distinct().select(*by, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("month"))
    zero, no_money = F.lit(0).cast("long").alias("orders"), F.lit(0).cast("decimal(28,2)").alias("gmv")
    parts = (orders.select(*by, "month", "orders", no_money), items.select(*by, "month", zero, "gmv"), calendar.select("*", zero, no_money))
    dense = reduce(DataFrame.unionByName, parts).groupBy(*by, "month").agg(F.sum("orders").alias("orders"), C.sum_money("gmv").alias("gmv"))

    inside = Window.partitionBy(*by).orderBy("month")
    of_year = Window.partitionBy(*by, F.floor(F.col("month") / 12)).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    change = lambda name, months: C.ratio(F.col(name) - F.lag(name, months).over(inside), F.lag(name, months).over(inside))
    year = F.floor(F.col("month") / 12).cast("int")
    return dense.select(
        *by,
        F.format_string("%04d-%02d", year, F.col("month") - year * 12 + 1).alias("month_label"),
        "gmv",
        "orders",
        F.sum("gmv").over(of_year).cast("decimal(28,2)").alias("gmv_ytd"),
        F.sum("gmv").over(inside.rowsBetween(-11, 0)).cast("decimal(28,2)").alias("gmv_rolling_12m"),
        change("gmv", 12).alias("yoy_change"),
        change("orders", 1).alias("mom_change"),
    )
