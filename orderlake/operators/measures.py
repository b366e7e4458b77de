"""Report measures over the star schema.

Each fact is aggregated on its own to the reporting grain and only the small
aggregates are joined, so an order is never counted once per item line. Time
series are computed on a dense month spine, so a missing month never shifts a
year-on-year or month-on-month comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.config import Settings
from orderlake.functions import columns as C


def month_of_date_key(c: str = "date_key") -> F.Column:
    k = F.col(c).cast("string")
    return F.concat(F.substring(k, 1, 4), F.lit("-"), F.substring(k, 5, 2))


def year_of_date_key(c: str = "date_key") -> F.Column:
    return (F.col(c) / F.lit(10000)).cast("int")


def month_spine(spark: SparkSession, cfg: Settings) -> DataFrame:
    """Every calendar month of the analysis window, with a running month index."""
    start = cfg.window_start.year * 12 + cfg.window_start.month - 1
    end_dt = cfg.window_end
    end = end_dt.year * 12 + end_dt.month - 1 - (1 if end_dt.day == 1 and end_dt.hour == 0 else 0)
    months = spark.range(start, end + 1, 1, 1).select(F.col("id").alias("month_index"))
    year = (F.col("month_index") / 12).cast("int")
    month = F.col("month_index") - year * 12 + 1
    return months.select(
        "month_index",
        F.format_string("%04d-%02d", year, month).alias("month_label"),
        year.alias("year"),
        (F.col("month_index") - F.lit(start)).alias("position"),
    )


def _label_index(label: str = "month_label") -> F.Column:
    return F.substring(F.col(label), 1, 4).cast("int") * 12 + F.substring(F.col(label), 6, 2).cast("int") - 1


def sales_kpis(fact: DataFrame, fact_items: DataFrame) -> DataFrame:
    orders = fact.groupBy(C.month_label("order_purchase_timestamp").alias("month_label")).agg(
        F.count(F.lit(1)).alias("total_orders")
    )
    items = fact_items.groupBy(month_of_date_key().alias("month_label")).agg(
        C.sum_money("price").alias("total_gmv"),
        F.count(F.lit(1)).alias("total_items"),
        C.sum_money("freight_value").alias("freight_charged"),
    )
    rows = orders.join(items, "month_label", "left")
    return rows.select(
        "month_label",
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


def delivery_kpis(fact: DataFrame, customer_dim: DataFrame) -> DataFrame:
    rows = fact.select("customer_key", "delivery_days", "is_late").join(
        customer_dim.select("customer_key", "customer_state"), "customer_key", "inner"
    )
    agg = rows.groupBy("customer_state").agg(
        F.avg("delivery_days").cast("double").alias("avg_delivery_days"),
        F.count_if(F.col("is_late") == 1).alias("late_orders"),
        F.count("is_late").alias("measurable_orders"),
    )
    return agg.select(
        "customer_state",
        "avg_delivery_days",
        F.col("late_orders").cast("long"),
        F.col("measurable_orders").cast("long"),
        C.ratio(F.col("late_orders"), F.col("measurable_orders")).alias("late_rate"),
    )


def review_kpis(fact: DataFrame) -> DataFrame:
    score = F.col("review_score")
    agg = fact.groupBy(F.year("order_purchase_timestamp").alias("year")).agg(
        F.avg(score).cast("double").alias("avg_review_score"),
        F.avg(F.when(F.col("is_late") == 1, score)).cast("double").alias("avg_review_late"),
        F.avg(F.when(F.col("is_late") == 0, score)).cast("double").alias("avg_review_on_time"),
    )
    return agg.withColumn("late_review_gap", F.col("avg_review_late") - F.col("avg_review_on_time"))


def customer_kpis(fact: DataFrame) -> DataFrame:
    per_person = fact.groupBy(F.year("order_purchase_timestamp").alias("year"), "customer_key").agg(
        F.count(F.lit(1)).alias("n")
    )
    agg = per_person.groupBy("year").agg(
        F.count(F.lit(1)).alias("unique_customers"), F.count_if(F.col("n") > 1).alias("repeat_customers")
    )
    return agg.select(
        "year",
        F.col("unique_customers").cast("long"),
        F.col("repeat_customers").cast("long"),
        C.ratio(F.col("repeat_customers"), F.col("unique_customers")).alias("repeat_rate"),
    )


def monthly_gmv(fact_items: DataFrame) -> DataFrame:
    """GMV per month that has item lines (sparse)."""
    return fact_items.groupBy(month_of_date_key().alias("month_label")).agg(C.sum_money("price").alias("gmv"))


def _dense_gmv(spark: SparkSession, fact_items: DataFrame, cfg: Settings) -> DataFrame:
    spine = month_spine(spark, cfg)
    sparse = monthly_gmv(fact_items)
    # One row per calendar month: its size is set by the calendar, not by the data volume.
    return spine.join(F.broadcast(sparse), "month_label", "left").withColumn(
        "gmv", C.zero_money(F.col("gmv"))
    )


def gmv_ytd(spark: SparkSession, fact_items: DataFrame, cfg: Settings) -> DataFrame:
    dense = _dense_gmv(spark, fact_items, cfg)
    w = Window.partitionBy("year").orderBy("month_index").rowsBetween(Window.unboundedPreceding, 0)
    return dense.select("month_label", "gmv", F.sum("gmv").over(w).cast("decimal(28,2)").alias("gmv_ytd"))


def gmv_yoy(spark: SparkSession, fact_items: DataFrame, cfg: Settings) -> DataFrame:
    dense = _dense_gmv(spark, fact_items, cfg)
    prior = monthly_gmv(fact_items).select(
        (_label_index() + 12).alias("month_index"), F.col("gmv").alias("gmv_prior")
    )
    # One row per calendar month (bounded by the calendar).
    rows = dense.join(F.broadcast(prior), "month_index", "left")
    change = F.when(
        F.col("gmv_prior") != 0,
        C.ratio(F.col("gmv") - F.col("gmv_prior"), F.col("gmv_prior")),
    )
    return rows.select("month_label", "gmv", "gmv_prior", change.alias("yoy_change"))


def orders_mom(spark: SparkSession, fact: DataFrame, cfg: Settings) -> DataFrame:
    spine = month_spine(spark, cfg)
    sparse = fact.groupBy(C.month_label("order_purchase_timestamp").alias("month_label")).agg(
        F.count(F.lit(1)).alias("n")
    )
    prior = sparse.select((_label_index() + 1).alias("month_index"), F.col("n").alias("orders_prior"))
    # Both sides hold one row per calendar month, so broadcasting them is bounded.
    rows = spine.join(F.broadcast(sparse), "month_label", "left").join(F.broadcast(prior), "month_index", "left")
    orders = F.coalesce("n", F.lit(0)).cast("long")
    return rows.select(
        "month_label",
        orders.alias("orders"),
        F.col("orders_prior").cast("long"),
        C.ratio(orders - F.col("orders_prior"), F.col("orders_prior")).alias("mom_change"),
    )


def gmv_rolling_12m(spark: SparkSession, fact_items: DataFrame, cfg: Settings) -> DataFrame:
    dense = _dense_gmv(spark, fact_items, cfg)
    w = Window.orderBy("month_index").rangeBetween(-11, 0)
    return dense.select(
        "month_label",
        "gmv",
        F.sum("gmv").over(w).cast("decimal(28,2)").alias("gmv_rolling_12m"),
        (F.col("position") >= 11).cast("int").alias("is_full_window"),
    )


def segment_kpis(serving_customer: DataFrame) -> DataFrame:
    seg = F.col("segment")
    return serving_customer.groupBy("customer_state").agg(
        F.count_if(seg == "Champions").cast("long").alias("champions"),
        F.count_if(seg == "Loyal").cast("long").alias("loyal"),
        F.count_if(seg == "At Risk").cast("long").alias("at_risk"),
    )


def cohort_kpis(matrix: DataFrame) -> DataFrame:
    return matrix.groupBy("month_offset").agg(
        F.max("cohort_size").cast("int").alias("cohort_size"),
        F.sum("active_customers").cast("long").alias("active_customers"),
        # Averaged as double: a decimal average would round the mean to eight places.
        F.avg(F.col("retention_pct").cast("double")).alias("retention_pct"),
    )
