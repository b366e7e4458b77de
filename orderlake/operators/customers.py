"""Customer marts: RFM scoring and cohort retention.

RFM works on the person (``customer_unique_id``) over the star's facts. Scores
come from one exact, unique global ranking per measure cut at floored fifths of
the population, not from ``ntile``. Cohorts work on cleaned in-scope orders over
all history so that a person's first-ever order decides their cohort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.config import Settings
from orderlake.functions import columns as C
from orderlake.operators.ranking import band_from_rank, global_rank
from orderlake.operators.star import in_scope_orders, order_person
from orderlake.sources.storage import materialize


# ---------------------------------------------------------------- RFM

def rfm_base(fact: DataFrame, fact_items: DataFrame, cfg: Settings) -> DataFrame:
    """Last purchase, order count, item spend and recency per person in the order fact."""
    spend = fact_items.groupBy("order_key").agg(F.sum("price").alias("order_spend"))
    orders = fact.select("order_key", "customer_key", "customer_unique_id", "order_purchase_timestamp")
    rows = orders.join(spend, "order_key", "left")
    base = rows.groupBy("customer_key", "customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase_ts"),
        F.count(F.lit(1)).cast("int").alias("frequency"),
        F.sum("order_spend").cast("decimal(18,2)").alias("monetary"),
    )
    return base.withColumn(
        "recency_days", C.floor_days_between(F.col("last_purchase_ts"), C.ts_lit(cfg.snapshot))
    )


def rfm_scores(base: DataFrame, cfg: Settings) -> DataFrame:
    """Recency and spend scores from unique global ranks cut at floor(N * i / 5)."""
    ids = F.col("customer_unique_id").asc()
    by_recency = global_rank(
        base.select("customer_unique_id", "last_purchase_ts", "monetary"),
        [F.col("last_purchase_ts").desc_nulls_last(), ids],
        "r_rank",
    )
    both = global_rank(
        by_recency.select("customer_unique_id", "monetary", "r_rank"),
        [F.col("monetary").asc_nulls_first(), ids],
        "m_rank",
    )
    total = F.lit(both.count())
    return both.select(
        "customer_unique_id",
        "r_rank",
        band_from_rank(F.col("r_rank"), total, cfg.score_bands, highest_first=True).alias("r_score"),
        "m_rank",
        band_from_rank(F.col("m_rank"), total, cfg.score_bands, highest_first=False).alias("m_score"),
    )


def segment_col(frequency: F.Column, r_score: F.Column) -> F.Column:
    return (
        F.when((frequency >= 2) & (r_score >= 4), F.lit("Champions"))
        .when((frequency >= 2) & (r_score == 3), F.lit("Loyal"))
        .when((frequency >= 2) & (r_score <= 2), F.lit("At Risk"))
        .when((frequency == 1) & (r_score >= 4), F.lit("Recent one-time"))
        .when((frequency == 1) & (r_score <= 3), F.lit("Lapsed one-time"))
        .otherwise(F.lit("UNCLASSIFIED"))
    )


def f_band_col(frequency: F.Column) -> F.Column:
    return F.when(frequency >= 3, F.lit("3+")).when(frequency == 2, F.lit("2")).when(frequency == 1, F.lit("1"))


def customer_rfm(base: DataFrame, scores: DataFrame) -> DataFrame:
    rows = base.join(scores.select("customer_unique_id", "r_score", "m_score"), "customer_unique_id")
    return rows.select(
        "customer_key",
        "customer_unique_id",
        "last_purchase_ts",
        "recency_days",
        "frequency",
        F.coalesce("monetary", F.lit(0)).cast("decimal(18,2)").alias("monetary"),
        "r_score",
        f_band_col(F.col("frequency")).alias("f_band"),
        "m_score",
        segment_col(F.col("frequency"), F.col("r_score")).alias("segment"),
    )


def segment_mix(rfm: DataFrame) -> DataFrame:
    """Customers and share per segment and per frequency band (two grouping sets in one pass)."""
    counted = rfm.groupingSets([["segment"], ["f_band"]], "segment", "f_band").agg(
        F.count(F.lit(1)).alias("customers"), F.grouping_id().alias("gid")
    )
    rows = counted.select(
        F.when(F.col("gid") == 1, F.lit("segment")).otherwise(F.lit("f_band")).alias("dimension"),
        F.when(F.col("gid") == 1, F.col("segment")).otherwise(F.col("f_band")).alias("value"),
        F.col("customers").cast("long").alias("customers"),
    )
    # Each dimension partitions all scored customers, so its group counts sum to N.
    total = F.sum("customers").over(Window.partitionBy("dimension"))
    return rows.withColumn("share_pct", C.pct(F.col("customers"), total))


def recency_cutoffs(rfm: DataFrame) -> DataFrame:
    return rfm.groupBy("r_score").agg(
        F.min("last_purchase_ts").alias("min_last_purchase_ts"),
        F.max("last_purchase_ts").alias("max_last_purchase_ts"),
        F.count(F.lit(1)).cast("long").alias("customers"),
    )


# ---------------------------------------------------------------- cohorts

def cohort_orders(orders: DataFrame, customers: DataFrame, cfg: Settings) -> DataFrame:
    """In-scope cleaned orders with a purchase time, any date, with their person."""
    history = in_scope_orders(orders, cfg).filter(F.col("order_purchase_timestamp").isNotNull())
    return order_person(history.select("order_id", "customer_id", "order_purchase_timestamp"), customers)


def cohort_assignment(history: DataFrame, cfg: Settings) -> DataFrame:
    """Each person's first order in the order history and the cohort that it puts them in."""
    first = history.filter(F.col("is_first_order") == 1).select(
        "customer_unique_id", F.col("order_purchase_timestamp").alias("first_purchase_ts")
    )
    cohort = F.when(
        F.col("first_purchase_ts") < C.ts_lit(cfg.window_start), F.lit(cfg.pre_window_cohort)
    ).otherwise(C.month_label("first_purchase_ts"))
    return first.withColumn("cohort_month", cohort)


def cohort_activity(history: DataFrame, assignment: DataFrame, cfg: Settings) -> DataFrame:
    """Distinct active people per cohort and calendar-month offset, with the cohort size.

    Everybody is active in their first month, so only repeat orders are matched with their person.
    """
    cohorts = assignment.filter(F.col("cohort_month") != F.lit(cfg.pre_window_cohort))
    repeats = history.filter(F.col("is_first_order") == 0).select("customer_unique_id", "order_purchase_timestamp")
    rows = repeats.join(cohorts, "customer_unique_id", "inner").select(
        "cohort_month",
        (C.month_index("order_purchase_timestamp") - C.month_index("first_purchase_ts")).cast("int").alias("month_offset"),
        "customer_unique_id",
    )
    later = rows.filter(F.col("month_offset") > 0).distinct().groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).cast("long").alias("active_customers")
    )
    at_first = cohorts.filter(F.col("customer_unique_id").isNotNull()).groupBy("cohort_month", F.lit(0).alias("month_offset")).agg(
        F.count(F.lit(1)).cast("long").alias("active_customers")
    )
    active = later.unionByName(at_first)
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    return active.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "month_offset", "cohort_size", "active_customers"
    )


def cohort_retention(
    spark: SparkSession,
    assignment: DataFrame,
    activity: DataFrame,
    rfm: DataFrame,
    cfg: Settings,
) -> DataFrame:
    """Zero-filled retention triangle up to the snapshot month, plus the pre-window sentinel row."""
    snapshot_index = cfg.snapshot_month.year * 12 + cfg.snapshot_month.month
    cohorts = (
        assignment.filter(F.col("cohort_month") != F.lit(cfg.pre_window_cohort))
        .groupBy("cohort_month")
        .agg(F.count(F.lit(1)).cast("int").alias("cohort_size"))
        .withColumn("cohort_month_start", F.to_date(F.concat(F.col("cohort_month"), F.lit("-01"))))
        .withColumn("last_offset", F.lit(snapshot_index) - C.month_index("cohort_month_start"))
        .filter(F.col("last_offset") >= 0)
    )
    cells = cohorts.select(
        "cohort_month",
        "cohort_month_start",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.col("last_offset"))).alias("month_offset"),
    )
    filled = cells.join(
        activity.select("cohort_month", "month_offset", "active_customers"),
        ["cohort_month", "month_offset"],
        "left",
    ).select(
        "cohort_month",
        "cohort_month_start",
        F.col("month_offset").cast("int"),
        "cohort_size",
        F.coalesce("active_customers", F.lit(0)).cast("int").alias("active_customers"),
    )
    matrix = filled.withColumn(
        "retention_pct",
        F.round(
            F.col("active_customers").cast("decimal(20,4)") * F.lit(100) / F.col("cohort_size").cast("decimal(20,4)"),
            4,
        ).cast("decimal(7,4)"),
    )
    pre = assignment.filter(F.col("cohort_month") == F.lit(cfg.pre_window_cohort)).select("customer_unique_id")
    sentinel_n = rfm.select("customer_unique_id").join(pre, "customer_unique_id", "left_semi").agg(
        F.count(F.lit(1)).cast("int").alias("n")
    )
    sentinel = sentinel_n.select(
        F.lit(cfg.pre_window_cohort).alias("cohort_month"),
        F.lit(None).cast("date").alias("cohort_month_start"),
        F.lit(0).cast("int").alias("month_offset"),
        F.col("n").alias("cohort_size"),
        F.col("n").alias("active_customers"),
        F.lit("100.0000").cast("decimal(7,4)").alias("retention_pct"),
    )
    return matrix.unionByName(sentinel)


def cohort_matrix_split(retention: DataFrame, cfg: Settings) -> DataFrame:
    part = F.when(F.col("cohort_month") == F.lit(cfg.pre_window_cohort), F.lit("sentinel")).otherwise(F.lit("matrix"))
    return retention.select(part.alias("part"), *retention.columns)


# ---------------------------------------------------------------- movement between segments

def segments_as_of(fact: DataFrame, when: dt.datetime, cfg: Settings) -> DataFrame:
    """(customer_unique_id, segment) as it was at ``when``, from the orders purchased before."""
    people = materialize(
        fact.filter(F.col("order_purchase_timestamp") < C.ts_lit(when))
        .groupBy("customer_unique_id")
        .agg(F.max("order_purchase_timestamp").alias("last_purchase_ts"), F.count(F.lit(1)).alias("frequency"))
    )
    ranked = global_rank(people, [F.col("last_purchase_ts").desc(), F.col("customer_unique_id").asc()], "r_rank")
    score = band_from_rank(F.col("r_rank"), F.lit(people.count()), cfg.score_bands, highest_first=True)
    return ranked.select("customer_unique_id", segment_col(F.col("frequency"), score).alias("segment"))


def segment_migration(rfm: DataFrame, earlier: DataFrame) -> DataFrame:
    """People by their segment then and now; those without an order then are 'New'."""
    then = earlier.select("customer_unique_id", F.col("segment").alias("from_segment"))
    moves = rfm.select("customer_unique_id", F.col("segment").alias("to_segment")).join(then, "customer_unique_id", "left")
    counts = moves.groupBy(F.coalesce("from_segment", F.lit("New")).alias("from_segment"), "to_segment").agg(F.count(F.lit(1)).alias("customers"))
    left = F.sum("customers").over(Window.partitionBy("from_segment"))
    return counts.withColumn("share_pct", C.pct(F.col("customers"), left))
