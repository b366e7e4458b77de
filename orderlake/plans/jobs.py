"""Build jobs: raw load, cleaning, star, marts, serving views and the whole rebuild.

Every job fully replaces the layer it writes and appends to its audit log only
after its gates pass, so a rerun, or a restart after a stop at any point, gives
the same tables and never logs a step twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.config import DEFAULT, Settings
from orderlake.operators import checks, controls, star
from orderlake.plans.warehouse import CLEAN_TABLES, MART_OBJECTS, RAW_TABLES, STAR_OBJECTS, Warehouse
from orderlake.sources.raw import RawSource, raw_schema, read_typed_csv
from orderlake.sources.releases import Releases
from orderlake.sources.storage import COMPRESSION, join_files, new_run_dir
from orderlake.sources.store import Store

# ---------------------------------------------------------------- raw layer


def raw_load(
    spark: SparkSession,
    source: RawSource,
    store: Store,
    expected: dict[str, int] | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Copy the nine inputs unchanged into the raw layer and, if the counts are as expected, log them.

    Counts are observed during the write, so each input is read once. A missing
    input is written as an empty table and counts 0 rows.
    """
    run = store.next_run_id() if run_id is None else run_id
    rows = []
    for table in RAW_TABLES:
        name = source.input_name(table)
        if source.exists(table):
            df = source.read(spark, table)
        else:
            df = spark.createDataFrame([], raw_schema(table))
        obs = Observation(f"load_{name}_{run}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            store.path("raw", f"{name}.parquet"), compression=COMPRESSION
        )
        count = int(obs.get.get("rows", 0) or 0)
        rows.append((run, name, count, source.path(table)))
    log = spark.createDataFrame(rows, "run_id int, table_name string, row_count bigint, source_file string")
    if expected is not None:
        gate = checks.check_load_counts(log, expected_counts(spark, expected))
        checks.raise_on(gate, F.col("status") == "FAIL", "raw load counts differ from the expected counts")
    store.append_log(log, "load_log")
    return log.select("table_name", "row_count", "run_id", "source_file")


def delivered_rows(spark: SparkSession, source: RawSource) -> dict[str, int]:
    """Rows in each input, 0 if it is missing."""
    return {source.input_name(t): source.read(spark, t).count() if source.exists(t) else 0 for t in RAW_TABLES}


def expected_counts(spark: SparkSession, expected: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(expected.items()), "table_name string, expected bigint")


# ---------------------------------------------------------------- clean layer

CLEANING_RULES = (
    ("CUSTOMERS_TYPED", "customers", None),
    ("SELLERS_TYPED", "sellers", None),
    ("GEOLOCATION_DEDUP", "geolocation", "filtered_count"),
    ("GEOLOCATION_MISSING_COORDS", "geolocation", "is_coordinates_missing"),
    ("ORDERS_TYPED", "orders", None),
    ("ORDER_ITEMS_TYPED", "order_items", "flag_shipping_limit_anomaly"),
    ("PAYMENTS_TYPED", "payments", "flag_undefined_type"),
    ("CATEGORY_TRANSLATION", "category_translation", None),
    ("PRODUCTS_TYPED", "products", "flag_missing_dimensions"),
    ("REVIEWS_DEDUP", "reviews", None),
)


def raw_layer(store: Store, source: RawSource) -> RawSource:
    """The written raw layer, addressed like the original inputs."""
    return RawSource(store.layer_dir("raw"), "parquet", {t: source.input_name(t) for t in RAW_TABLES})


def _raw_warehouse(spark: SparkSession, store: Store, source: RawSource, cfg: Settings) -> Warehouse:
    return Warehouse(spark, raw_layer(store, source), cfg, keep=False)


def clean_build(spark: SparkSession, store: Store, source: RawSource, cfg: Settings, run_id: int) -> DataFrame:
    """Write the nine cleaned tables from the raw layer and log each cleaning rule."""
    wh = _raw_warehouse(spark, store, source, cfg)
    written = {t: store.write(wh.clean(t), "clean", t) for t in CLEAN_TABLES}
    gate = checks.check_constraints(written).filter(F.col("rule") == "pk")
    checks.raise_on(gate, F.col("violations") > 0, "duplicate or missing key in a cleaned table")
    raw_in = {t: wh.raw(t).count() for t in RAW_TABLES}
    rows = []
    for rule, table, flag in CLEANING_RULES:
        df = written[table]
        agg = df.agg(F.count(F.lit(1)).alias("n"), *([F.sum(flag).alias("f")] if flag else [])).first()
        n_out = int(agg["n"])
        flagged = int(agg["f"] or 0) if flag else 0
        if rule == "GEOLOCATION_MISSING_COORDS":
            rows.append((run_id, rule, table, flagged, flagged, flagged))
        else:
            rows.append((run_id, rule, table, raw_in[table], n_out, flagged))
    log = spark.createDataFrame(rows, "run_id int, rule_id string, table_name string, rows_in bigint, rows_out bigint, rows_flagged bigint")
    store.append_log(log, "cleaning_log")
    return log.select("rule_id", "table_name", "rows_in", "rows_out", "rows_flagged", "run_id")


def _clean_overrides(store: Store) -> dict[str, DataFrame]:
    return {f"clean.{t}": store.read("clean", t) for t in CLEAN_TABLES}


# ---------------------------------------------------------------- star and marts


def star_build(spark: SparkSession, store: Store, source: RawSource, cfg: Settings, run_id: int) -> DataFrame:
    """Write the calendar, dimensions, facts and excluded orders; check conservation and keys."""
    wh = _raw_warehouse(spark, store, source, cfg)
    wh.use(_clean_overrides(store))
    # The marts read it too, so it is stored with the star.
    wh.use({"order_history": store.write(star.order_history(wh.orders, wh.customers, cfg), "star", "order_history")})
    for name in STAR_OBJECTS:
        wh.use({name: store.write(wh.object(name), "star", name)})
    counts = {name: wh.built(name).count() for name in STAR_OBJECTS}
    orders_n = wh.orders.count()
    if counts["fact_orders"] + counts["excluded_orders"] != orders_n:
        raise checks.CheckFailed(
            f"orders not conserved: {counts['fact_orders']} fact + {counts['excluded_orders']} excluded != {orders_n}"
        )
    fk = checks.check_foreign_keys(star_relations(wh))
    checks.raise_on(fk, F.col("orphan_rows") > 0, "fact key without a dimension row")
    log = spark.createDataFrame(
        [(run_id, n, counts[n]) for n in STAR_OBJECTS], "run_id int, object_name string, rows_written bigint"
    )
    store.append_log(log, "build_log")
    return log.select("object_name", "rows_written", "run_id")


def star_relations(wh: Warehouse) -> list[tuple[str, DataFrame, F.Column, DataFrame, F.Column]]:
    fo, fi = wh.fact_orders, wh.fact_order_items
    k = F.col
    return [
        ("fact_orders.customer_key->dim_customer", fo, k("customer_key"), wh.dim_customer, k("customer_key")),
        ("fact_orders.date_key->dim_date", fo, k("date_key"), wh.dim_date, k("date_key")),
        ("fact_order_items.order_key->fact_orders", fi, k("order_key"), fo, k("order_key")),
        ("fact_order_items.product_key->dim_product", fi, k("product_key"), wh.dim_product, k("product_key")),
        ("fact_order_items.seller_key->dim_seller", fi, k("seller_key"), wh.dim_seller, k("seller_key")),
        ("fact_order_items.customer_key->dim_customer", fi, k("customer_key"), wh.dim_customer, k("customer_key")),
        ("fact_order_items.date_key->dim_date", fi, k("date_key"), wh.dim_date, k("date_key")),
    ]


def _star_overrides(store: Store) -> dict[str, DataFrame]:
    return {name: store.read("star", name) for name in STAR_OBJECTS}


def marts_build(spark: SparkSession, store: Store, source: RawSource, cfg: Settings, run_id: int) -> DataFrame:
    """Write the customer RFM table and the cohort retention table; check their rules."""
    wh = _raw_warehouse(spark, store, source, cfg)
    wh.use(_clean_overrides(store))
    wh.use(_star_overrides(store) | {"order_history": store.read("star", "order_history")})
    for name in MART_OBJECTS:
        wh.use({name: store.write(wh.object(name), "mart", name)})
    rfm, retention = wh.built("customer_rfm"), wh.built("cohort_retention")
    matrix = retention.filter(F.col("cohort_month") != F.lit(cfg.pre_window_cohort))
    rules = checks.check_row_rules(wh.fact_orders, rfm, matrix)
    checks.raise_on(rules, F.col("violations") > 0, "segment or cohort rule broken")
    members = checks.check_conservation(
        wh.fact_orders, wh.excluded_orders, wh.orders, wh.centroids, wh.raw("geolocation"), retention, rfm
    ).filter(F.col("identity") == "cohort_members")
    checks.raise_on(members, F.col("holds") != 1, "cohort membership not conserved")
    log = spark.createDataFrame(
        [(run_id, n, wh.built(n).count()) for n in MART_OBJECTS], "run_id int, object_name string, rows_written bigint"
    )
    store.append_log(log, "build_log")
    return log.select("object_name", "rows_written", "run_id")


# ---------------------------------------------------------------- serving

SERVING_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_date": (
        "date_key", "full_date", "year", "quarter", "month", "month_name", "year_month_key", "month_label",
        "month_start_date", "week_of_year", "day_of_week", "day_name", "is_in_window", "is_jan_aug",
    ),
    "dim_customer": (
        "customer_key", "customer_zip_code_prefix", "customer_city", "customer_state", "geolocation_lat",
        "geolocation_lng", "coordinates_missing", "recency_days", "frequency", "monetary", "r_score", "f_band",
        "m_score", "segment",
    ),
    "dim_product": (
        "product_key", "product_category_name", "category_name_english", "category_display_name",
        "product_name_length", "product_description_length", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm", "flag_missing_dimensions",
    ),
    "dim_seller": (
        "seller_key", "seller_zip_code_prefix", "seller_city", "seller_state", "geolocation_lat", "geolocation_lng",
        "coordinates_missing",
    ),
    "dim_order": ("order_key", "order_id"),
    "fact_orders": (
        "order_key", "customer_key", "date_key", "order_status", "delivery_days", "is_late", "review_score",
        "payment_total", "item_count", "seller_count", "customer_order_seq", "is_first_order",
    ),
    "fact_order_items": (
        "order_item_key", "order_key", "product_key", "seller_key", "customer_key", "date_key", "price",
        "freight_value", "flag_shipping_limit_anomaly", "is_late", "review_score", "order_status",
    ),
    "cohort_retention": (
        "cohort_month", "cohort_month_start", "month_offset", "cohort_size", "active_customers", "retention_pct",
    ),
    "cohort_pre2017": (
        "cohort_month", "cohort_month_start", "month_offset", "cohort_size", "active_customers", "retention_pct",
    ),
}


def serving_customer(customer_dim: DataFrame, rfm: DataFrame) -> DataFrame:
    """The customer view: dimension attributes with the RFM columns, natural key dropped."""
    scores = rfm.select("customer_key", "recency_days", "frequency", "monetary", "r_score", "f_band", "m_score", "segment")
    return customer_dim.join(scores, "customer_key", "left").select(*SERVING_COLUMNS["dim_customer"])


def serving_views(wh: Warehouse) -> dict[str, DataFrame]:
    cfg = wh.cfg
    sentinel = F.col("cohort_month") == F.lit(cfg.pre_window_cohort)
    return {
        "dim_date": wh.dim_date.select(*SERVING_COLUMNS["dim_date"]),
        "dim_customer": serving_customer(wh.dim_customer, wh.customer_rfm),
        "dim_product": wh.dim_product.select(*SERVING_COLUMNS["dim_product"]),
        "dim_seller": wh.dim_seller.select(*SERVING_COLUMNS["dim_seller"]),
        "dim_order": wh.fact_orders.select(*SERVING_COLUMNS["dim_order"]),
        "fact_orders": wh.fact_orders.select(*SERVING_COLUMNS["fact_orders"]),
        "fact_order_items": wh.fact_order_items.select(*SERVING_COLUMNS["fact_order_items"]),
        "cohort_retention": wh.cohort_retention.filter(~sentinel).select(*SERVING_COLUMNS["cohort_retention"]),
        "cohort_pre2017": wh.cohort_retention.filter(sentinel).select(*SERVING_COLUMNS["cohort_pre2017"]),
    }


def create_views(spark: SparkSession, store: Store, source: RawSource, cfg: Settings, prefix: str = "serving_") -> None:
    """Session views for the report over the written layers."""
    wh = _raw_warehouse(spark, store, source, cfg)
    wh.use(_clean_overrides(store))
    wh.use(_star_overrides(store))
    wh.use({n: store.read("mart", n) for n in MART_OBJECTS})
    for name, df in serving_views(wh).items():
        df.createOrReplaceTempView(prefix + name)


def serving_publish(
    spark: SparkSession, store: Store, source: RawSource, cfg: Settings, prefix: str = "serving_"
) -> DataFrame:
    """Publish the report's slim views as session views over the written layers and check them."""
    create_views(spark, store, source, cfg, prefix)
    built = store.read_log("build_log")
    latest = built.groupBy("object_name").agg(F.max_by("rows_written", "run_id").alias("n")).collect()
    written = {r["object_name"]: int(r["n"]) for r in latest}
    matrix_rows = store.read("mart", "cohort_retention").filter(
        F.col("cohort_month") != F.lit(cfg.pre_window_cohort)
    ).count()
    expected = {
        "dim_date": written.get("dim_date", -1),
        "dim_customer": written.get("dim_customer", -1),
        "dim_product": written.get("dim_product", -1),
        "dim_seller": written.get("dim_seller", -1),
        "dim_order": written.get("fact_orders", -1),
        "fact_orders": written.get("fact_orders", -1),
        "fact_order_items": written.get("fact_order_items", -1),
        "cohort_retention": matrix_rows,
        "cohort_pre2017": 1,
    }
    return check_serving(spark, prefix, expected, cfg)


def check_serving(spark: SparkSession, prefix: str, expected: dict[str, int], cfg: Settings) -> DataFrame:
    return checks.check_serving_contract(
        spark,
        {name: prefix + name for name in SERVING_COLUMNS},
        expected,
        SERVING_COLUMNS,
        {"cohort_retention": ("cohort_month", cfg.pre_window_cohort)},
        ["fact_orders", "fact_order_items"],
    )


# ---------------------------------------------------------------- whole rebuild


def warehouse_rebuild(
    spark: SparkSession,
    source: RawSource,
    store: Store,
    cfg: Settings = DEFAULT,
    expected: dict[str, int] | None = None,
    run_id: int | None = None,
    prefix: str = "serving_",
) -> DataFrame:
    """Raw load, cleaning, star, marts and serving under one run id; returns the row census."""
    loaded = raw_load(spark, source, store, expected, run_id)
    run_id = int(loaded.first()["run_id"])
    clean_build(spark, store, source, cfg, run_id)
    starred = star_build(spark, store, source, cfg, run_id)
    marts = marts_build(spark, store, source, cfg, run_id)
    served = serving_publish(spark, store, source, cfg, prefix)
    checks.raise_on(served, F.col("status") == "FAIL", "serving contract broken")
    clean_rows = [(t, store.read("clean", t).count()) for t in CLEAN_TABLES]
    census = (
        loaded.select(F.lit("raw").alias("layer"), F.col("table_name").alias("object_name"), F.col("row_count").alias("rows"))
        .unionByName(spark.createDataFrame([("clean", t, n) for t, n in clean_rows], "layer string, object_name string, rows bigint"))
        .unionByName(starred.select(F.lit("star").alias("layer"), "object_name", F.col("rows_written").alias("rows")))
        .unionByName(marts.select(F.lit("mart").alias("layer"), "object_name", F.col("rows_written").alias("rows")))
    )
    return census


def warehouse_refresh(
    spark: SparkSession, source: RawSource, releases: Releases, cfg: Settings = DEFAULT, expected: dict[str, int] | None = None
) -> DataFrame:
    """Replace the warehouse by one built from a new delivery, and show each object's rows before and after.

    ``expected`` holds the row counts that came with the delivery. The new tables, logs and
    report views take the place of the old ones only after every gate has passed; a refresh
    that stops leaves the warehouse as it was and can simply be started again. Before the
    first refresh every object has 0 rows.
    """
    before, run_id, store = releases.store(), releases.next_run_id(), releases.draft()
    census = warehouse_rebuild(spark, source, store, cfg, expected, run_id, prefix="next_")
    now = store.write(census.coalesce(1), "audit", "census")
    releases.release(store, run_id)
    create_views(spark, store, source, cfg)
    old = before.read("audit", "census") if before else now.limit(0)
    rows = lambda side: F.coalesce(F.col(side), F.lit(0))
    both = now.withColumnRenamed("rows", "new").join(old.withColumnRenamed("rows", "old"), ["layer", "object_name"], "full")
    return both.select(
        "layer", "object_name", rows("old").alias("previous_rows"), rows("new").alias("current_rows"), (rows("new") - rows("old")).alias("added_rows")
    )


# ---------------------------------------------------------------- exports and cross-checks


def rfm_csv_export(rfm: DataFrame, path: str) -> DataFrame:
    """Write the RFM table as one UTF-8 CSV with a header, sorted by person, and return it read back.

    Sorted parts are written in parallel and then joined in order, so no task sorts
    or holds the whole table. The file is in folder ``path``.
    """
    spark = rfm.sparkSession
    rows = rfm.select(*controls.RFM_EXPORT_COLUMNS).orderBy("customer_unique_id")
    parts = f"{new_run_dir(spark, 'csv-parts')}/rows"
    rows.write.option("header", False).option("escape", '"').option("encoding", "UTF-8").csv(parts)
    join_files(spark, parts, f"{path}/customer_rfm.csv", ",".join(rows.columns))
    return read_typed_csv(rfm.sparkSession, path, controls.RFM_EXPORT_SCHEMA)
