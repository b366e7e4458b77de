"""Control totals: headline figures computed a second way, straight from the raw
tables with the cleaning rules only (no star schema), pinned as a JSON document
and compared with the star's own figures.

A second route for the RFM table lives here too; comparing it with the star-based
table row by row catches join and grain mistakes in either route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.config import Settings
from orderlake.functions import columns as C
from orderlake.operators import cleaning
from orderlake.operators.customers import customer_rfm, rfm_scores
from orderlake.operators.measures import month_of_date_key
from orderlake.operators.star import delivery_days_col, is_late_col, order_person, population_orders
from orderlake.sources.storage import keep_as_table, new_run_dir

MONEY = "decimal(28,2)"


def _metric_rows(df: DataFrame, metrics: list[tuple[str, F.Column]]) -> DataFrame:
    """One aggregate over ``df`` as (test_name, value) rows, values as exact text."""
    agg = df.agg(*[expr.alias(f"m{i}") for i, (_, expr) in enumerate(metrics)])
    items = F.array(
        *[F.struct(F.lit(n).alias("test_name"), F.col(f"m{i}").cast("string").alias("value")) for i, (n, _) in enumerate(metrics)]
    )
    return agg.select(F.explode(items).alias("x")).select("x.*")


def _figures(orders: DataFrame, items: DataFrame, people: F.Column, n_items: F.Column) -> list[DataFrame]:
    return [
        _metric_rows(
            orders,
            [
                ("orders.analytic", F.count(F.lit(1))),
                ("delivery.late_orders", F.count_if(F.col("is_late") == 1)),
                ("delivery.measurable_orders", F.count("is_late")),
                ("delivery.avg_days", F.round(F.avg("delivery_days"), 4).cast("decimal(20,4)")),
                ("reviews.scored_orders", F.count("review_score")),
                ("reviews.avg_score", F.round(F.avg("review_score"), 4).cast("decimal(20,4)")),
                ("customers.analytic_people", F.countDistinct(people)),
            ],
        ),
        _metric_rows(
            items,
            [
                ("items.analytic", n_items),
                ("gmv.analytic", F.coalesce(F.sum("price"), F.lit(0)).cast(MONEY)),
                ("freight.analytic", F.coalesce(F.sum("freight_value"), F.lit(0)).cast(MONEY)),
            ],
        ),
        items.groupBy(F.col("month_label")).agg(C.sum_money("price").alias("v")).select(
            F.concat(F.lit("gmv.month."), F.col("month_label")).alias("test_name"), F.col("v").cast("string").alias("value")
        ),
    ]


def sold_per_order(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Number, price and freight of each order's item lines whose product and seller are known."""
    known = items.join(products.select("product_id"), "product_id", "left_semi").join(sellers.select("seller_id"), "seller_id", "left_semi")
    return known.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight_value")
    )


def control_totals(raw: dict[str, DataFrame], cfg: Settings) -> DataFrame:
    """Figures from the raw tables with the cleaning rules only, bypassing the star schema.

    All figures of the population come from one narrow table with a row per order, which is
    stored first, as each group of figures would else join the inputs anew.
    """
    orders = cleaning.clean_orders(raw["orders"])
    customers = cleaning.clean_customers(raw["customers"])
    items = cleaning.clean_order_items(raw["order_items"], cfg)
    reviews = cleaning.dedupe_reviews(raw["reviews"], ("order_id", "review_score"))
    bought = population_orders(orders, cfg).select(
        "order_id",
        "customer_id",
        C.month_label("order_purchase_timestamp").alias("month_label"),
        is_late_col().alias("is_late"),
        delivery_days_col().alias("delivery_days"),
    )
    pop = (
        order_person(bought, customers)
        .join(reviews, "order_id", "left")
        .join(sold_per_order(items, raw["products"], raw["sellers"]), "order_id", "left")
        .drop("order_id", "customer_id")
    )
    pop = keep_as_table(pop, f"{new_run_dir(pop.sparkSession, 'control-totals')}/orders")
    whole = _metric_rows(
        orders,
        [
            ("orders.all", F.count(F.lit(1))),
            ("orders.in_scope", F.count_if(C.in_scope("order_status", cfg))),
        ],
    )
    sold = pop.filter(F.col("lines").isNotNull())
    frames = [whole, *_figures(pop, sold, F.col("customer_unique_id"), F.coalesce(F.sum("lines"), F.lit(0)))]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def star_figures(orders: DataFrame, fact: DataFrame, fact_items: DataFrame, cfg: Settings) -> DataFrame:
    """The same figures read off the star schema."""
    whole = _metric_rows(
        orders,
        [
            ("orders.all", F.count(F.lit(1))),
            ("orders.in_scope", F.count_if(C.in_scope("order_status", cfg))),
        ],
    )
    items = fact_items.withColumn("month_label", month_of_date_key())
    frames = [whole, *_figures(fact, items, F.col("customer_key"), F.count(F.lit(1)))]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- pinned document

def totals_document(totals: DataFrame) -> DataFrame:
    """A one-row document: one text field per metric, named by its dotted path."""
    return totals.groupBy().pivot("test_name").agg(F.first("value"))


def write_totals_document(totals: DataFrame, path: str) -> None:
    totals_document(totals).coalesce(1).write.mode("overwrite").json(path)


def read_totals_document(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Read a pinned document back as (test_name, value) rows."""
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    doc = spark.read.schema(schema).json(path)
    items = F.array(*[F.struct(F.lit(n).alias("test_name"), F.col(f"`{n}`").alias("value")) for n in names])
    return doc.select(F.explode(items).alias("x")).select("x.*")


# ---------------------------------------------------------------- RFM, second route

RFM_EXPORT_COLUMNS = (
    "customer_unique_id",
    "recency_days",
    "frequency",
    "monetary",
    "r_score",
    "f_band",
    "m_score",
    "segment",
)

RFM_EXPORT_SCHEMA = (
    "customer_unique_id string, recency_days int, frequency int, monetary decimal(18,2), "
    "r_score int, f_band string, m_score int, segment string"
)


def rfm_from_clean(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame, cfg: Settings
) -> DataFrame:
    """RFM straight from the cleaned tables: population orders, their person, and their
    sellable item lines (product and seller known), without any star object."""
    pop = order_person(population_orders(orders, cfg).select("order_id", "customer_id", "order_purchase_timestamp"), customers)
    spend = sold_per_order(items, products, sellers).select("order_id", F.col("price").alias("spend"))
    base = pop.join(spend, "order_id", "left").groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase_ts"),
        F.countDistinct("order_id").cast("int").alias("frequency"),
        F.sum("spend").cast("decimal(18,2)").alias("monetary"),
    )
    base = base.withColumn(
        "recency_days", C.floor_days_between(F.col("last_purchase_ts"), C.ts_lit(cfg.snapshot))
    ).withColumn("customer_key", F.lit(None).cast("long"))
    base = keep_as_table(base, f"{new_run_dir(base.sparkSession, 'second-rfm')}/base")
    return customer_rfm(base, rfm_scores(base, cfg)).select(*RFM_EXPORT_COLUMNS)
