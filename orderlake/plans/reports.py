"""Named reports and jobs, each a function of ``(spark, source_dir)``.

``source_dir`` is the folder holding the nine raw inputs. Reports open the
session's shared ``Warehouse`` over that folder, so its layers are built once and
reused by every later report. Jobs that write (raw load, builds, exports) take a
fresh folder under the shared checkpoint folder for each run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import DEFAULT
from orderlake.functions import columns as C
from orderlake.operators import analyses, checks, cleaning, controls, customers, measures, profiling, reconcile, slicing, star
from orderlake.plans import jobs
from orderlake.plans.warehouse import RAW_TABLES, Warehouse, open_warehouse
from orderlake.sources.raw import RawSource
from orderlake.sources.storage import new_run_dir
from orderlake.sources.store import Store
from orderlake.streaming import landing


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return open_warehouse(spark, source_dir, DEFAULT)


def _raw_by_input(wh: Warehouse) -> dict[str, DataFrame]:
    return {wh.source.input_name(t): wh.raw(t) for t in RAW_TABLES}


def _fresh_store(spark: SparkSession, label: str) -> Store:
    return Store(spark, new_run_dir(spark, label))


# ---------------------------------------------------------------- cleaning


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).written("orders")


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).written("customers")


def clean_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).written("sellers")


def geolocation_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).centroids


def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).written("order_items")


def clean_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).written("payments")


def category_display_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return cleaning.category_display_labels(wh.raw("category_translation"), wh.cfg)


def clean_category_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).written("category_translation")


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).products


def dedupe_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).reviews


# ---------------------------------------------------------------- population and star


def order_population(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return star.order_population(wh.orders, wh.items, wh.cfg)


def excluded_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).excluded_orders


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_customer


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_product


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_seller


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_date


def order_rollups(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return star.order_rollups(wh.orders, wh.items, wh.payments)


def order_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).order_sequence


def delivery_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.delivery_outcomes(_wh(spark, source_dir).orders)


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).fact_orders


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).fact_order_items


def serving_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return jobs.serving_customer(wh.dim_customer, wh.customer_rfm)


# ---------------------------------------------------------------- RFM and cohorts


def rfm_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).rfm_base


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).rfm_scores


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).customer_rfm


def segment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.segment_mix(_wh(spark, source_dir).customer_rfm)


def recency_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.recency_cutoffs(_wh(spark, source_dir).customer_rfm)


def cohort_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).cohort_assignment


def cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).cohort_activity


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).cohort_retention


def cohort_matrix_split(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return customers.cohort_matrix_split(wh.cohort_retention, wh.cfg)


def _matrix(wh: Warehouse) -> DataFrame:
    return wh.cohort_retention.filter(F.col("cohort_month") != F.lit(wh.cfg.pre_window_cohort))


# ---------------------------------------------------------------- measures


def sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return measures.sales_kpis(wh.fact_orders, wh.fact_order_items)


def category_sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales measures per English category name and purchase year.

    An order counts once in every category it bought in, so AOV is the category's
    GMV over the orders that bought in it.
    """
    wh = _wh(spark, source_dir)
    return slicing.sales_kpis(wh.star_schema, ["category_name_english", "year"])


def seller_delivery_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery measures per seller and purchase month.

    An order counts once for every seller it bought from; the late rate is the
    share of the seller's measurable orders delivered after the estimated date.
    """
    wh = _wh(spark, source_dir)
    return slicing.delivery_kpis(wh.star_schema, ["seller_id", "month_label"])


def delivery_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return measures.delivery_kpis(wh.fact_orders, wh.dim_customer)


def review_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return measures.review_kpis(_wh(spark, source_dir).fact_orders)


def customer_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return measures.customer_kpis(_wh(spark, source_dir).fact_orders)


def gmv_ytd(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return measures.gmv_ytd(spark, wh.fact_order_items, wh.cfg)


def gmv_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return measures.gmv_yoy(spark, wh.fact_order_items, wh.cfg)


def orders_mom(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return measures.orders_mom(spark, wh.fact_orders, wh.cfg)


def gmv_rolling_12m(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return measures.gmv_rolling_12m(spark, wh.fact_order_items, wh.cfg)


def segment_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return measures.segment_kpis(serving_customer(spark, source_dir))


def cohort_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return measures.cohort_kpis(_matrix(_wh(spark, source_dir)))


# ---------------------------------------------------------------- analyses


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analyses.monthly_trend(wh.orders, wh.items, wh.cfg)


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analyses.top_categories(wh.fact_order_items, wh.dim_product, wh.cfg.top_k)


def year_splits(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analyses.year_splits(wh.orders, wh.cfg)


def order_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analyses.order_funnel(wh.orders, wh.items, wh.cfg)


def funnel_dropouts(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analyses.funnel_dropouts(wh.orders, wh.items, wh.cfg)


def repeat_rate_by_population(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analyses.repeat_rate_by_population(wh.orders, wh.customers, wh.items, wh.cfg)


def orders_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analyses.orders_per_customer(wh.orders, wh.customers)


def new_vs_returning(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.new_vs_returning(_wh(spark, source_dir).fact_orders)


def like_for_like_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analyses.like_for_like_yoy(wh.fact_orders, wh.fact_order_items, wh.dim_date)


def revenue_by_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analyses.revenue_by_category_year(wh.fact_order_items, wh.dim_product)


def revenue_by_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analyses.revenue_by_state_year(wh.fact_order_items, wh.dim_customer)


def review_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analyses.review_by_category(wh.fact_order_items, wh.dim_product)


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analyses.seller_scorecard(wh.fact_order_items, wh.dim_seller, wh.cfg)


def review_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.review_coverage(_wh(spark, source_dir).fact_orders)


def state_scoped_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analyses.state_scoped_kpis(spark, wh.fact_orders, wh.fact_order_items, wh.dim_customer, wh.cfg.scoped_states)


def order_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return analyses.order_detail(wh.fact_orders, wh.fact_order_items, wh.dim_customer, wh.dim_product, wh.dim_seller)


# ---------------------------------------------------------------- reconciliation


def _residuals(wh: Warehouse) -> DataFrame:
    return reconcile.order_residuals(wh.orders, wh.items, wh.payments, wh.cfg)


def order_residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _residuals(_wh(spark, source_dir))


def reconciliation_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reconcile.reconciliation_coverage(wh.orders, wh.items, wh.payments, wh.cfg)


def reconciliation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile.reconciliation_summary(_residuals(_wh(spark, source_dir)))


def residual_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reconcile.residual_percentiles(_residuals(wh), wh.cfg)


def residual_percentiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reconcile.residual_percentiles_approx(_residuals(wh), wh.cfg)


def residual_by_payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reconcile.residual_by_payment_mix(_residuals(wh), wh.payments)


def residual_by_installments(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reconcile.residual_by_installments(_residuals(wh), wh.payments)


def top_residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reconcile.top_residuals(wh.orders, wh.items, wh.payments, wh.cfg, wh.cfg.top_k)


def gap_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reconcile.gap_attribution(wh.orders, wh.items, wh.payments, wh.cfg)


def itemless_payment_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reconcile.itemless_payment_gap(wh.orders, wh.items, wh.payments, wh.cfg)


def excluded_status_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reconcile.excluded_status_audit(wh.orders, wh.payments, wh.cfg)


def late_flag_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reconcile.late_flag_audit(wh.orders, wh.cfg)


# ---------------------------------------------------------------- profiling


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.null_profile(_raw_by_input(_wh(spark, source_dir)))


def duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.duplicate_rows(_raw_by_input(_wh(spark, source_dir)))


def date_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    tables = {wh.source.input_name(t): wh.raw(t) for t in ("orders", "order_items", "reviews")}
    return profiling.date_profile(tables)


def key_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.key_cardinality(_raw_by_input(_wh(spark, source_dir)), profiling.raw_keys())


def value_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    attributes = [
        ("payment_type", wh.payments, F.col("payment_type")),
        ("review_score", wh.raw("reviews"), C.parse_int("review_score")),
        ("order_status", wh.orders, F.col("order_status")),
        ("purchase_month", wh.orders, C.month_label("order_purchase_timestamp")),
    ]
    return profiling.value_distribution(attributes)


def fanout_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return profiling.fanout_profile(
        {"order_items": wh.raw("order_items"), "payments": wh.raw("payments"), "reviews": wh.raw("reviews")}
    )


def childless_parents(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return profiling.childless_parents(wh.orders, {"payment": wh.raw("payments"), "review": wh.raw("reviews")})


def lookup_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return profiling.lookup_coverage(
        [
            ("customer_zip", wh.customers, "customer_zip_code_prefix", wh.centroids, "geolocation_zip_code_prefix"),
            ("seller_zip", wh.sellers, "seller_zip_code_prefix", wh.centroids, "geolocation_zip_code_prefix"),
            ("product_category", wh.products, "product_category_name", wh.category_lookup, "product_category_name"),
        ]
    )


def encoding_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return profiling.encoding_audit(
        [
            ("reviews", wh.raw("reviews"), "review_comment_title"),
            ("reviews", wh.raw("reviews"), "review_comment_message"),
            ("customers", wh.raw("customers"), "customer_city"),
            ("sellers", wh.raw("sellers"), "seller_city"),
            ("geolocation", wh.raw("geolocation"), "geolocation_city"),
        ]
    )


# ---------------------------------------------------------------- checks


def check_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return checks.check_constraints({t: wh.clean(t) for t in jobs.CLEAN_TABLES})


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    k = F.col
    clean_relations = [
        ("orders.customer_id->customers", wh.orders, k("customer_id"), wh.customers, k("customer_id")),
        ("order_items.order_id->orders", wh.items, k("order_id"), wh.orders, k("order_id")),
        ("payments.order_id->orders", wh.payments, k("order_id"), wh.orders, k("order_id")),
        ("reviews.order_id->orders", wh.reviews, k("order_id"), wh.orders, k("order_id")),
        ("order_items.product_id->products", wh.items, k("product_id"), wh.products, k("product_id")),
        ("order_items.seller_id->sellers", wh.items, k("seller_id"), wh.sellers, k("seller_id")),
    ]
    mart_relations = [
        ("customer_rfm.customer_key->dim_customer", wh.customer_rfm, k("customer_key"), wh.dim_customer, k("customer_key")),
        ("cohort_retention.cohort_month->dim_date", _matrix(wh), k("cohort_month"), wh.dim_date, k("month_label")),
    ]
    return checks.check_foreign_keys([*clean_relations, *jobs.star_relations(wh), *mart_relations])


def check_cast_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    o, i, p, r, pr = (wh.raw(t) for t in ("orders", "order_items", "payments", "reviews", "products"))
    pairs = [("orders", c, o, F.col(c), C.parse_ts(c).isNull()) for c in cleaning.ORDER_TIMES]
    pairs += [
        ("order_items", "order_item_id", i, F.col("order_item_id"), C.parse_int("order_item_id").isNull()),
        ("order_items", "shipping_limit_date", i, F.col("shipping_limit_date"), C.parse_ts("shipping_limit_date").isNull()),
        ("order_items", "price", i, F.col("price"), C.parse_decimal("price").isNull()),
        ("order_items", "freight_value", i, F.col("freight_value"), C.parse_decimal("freight_value").isNull()),
        ("payments", "payment_sequential", p, F.col("payment_sequential"), C.parse_int("payment_sequential").isNull()),
        ("payments", "payment_installments", p, F.col("payment_installments"), C.parse_int("payment_installments").isNull()),
        ("payments", "payment_value", p, F.col("payment_value"), C.parse_decimal("payment_value").isNull()),
        ("reviews", "review_score", r, F.col("review_score"), C.parse_int("review_score").isNull()),
        ("reviews", "review_creation_date", r, F.col("review_creation_date"), C.parse_ts("review_creation_date").isNull()),
        ("reviews", "review_answer_timestamp", r, F.col("review_answer_timestamp"), C.parse_ts("review_answer_timestamp").isNull()),
    ]
    pairs += [("products", dst, pr, F.col(src), C.parse_int(src).isNull()) for src, dst in cleaning.PRODUCT_INTEGERS]
    resolved = cleaning.resolve_categories(pr, wh.category_lookup, wh.cfg)
    pairs.append(
        ("products", "product_category_name", resolved, F.col("raw_category"), F.col("category_name_english") == wh.cfg.unknown_category)
    )
    return checks.check_cast_loss(pairs)


def check_row_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return checks.check_row_rules(wh.fact_orders, wh.customer_rfm, _matrix(wh))


def check_order_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    history = customers.cohort_orders(wh.orders, wh.customers, wh.cfg)
    return checks.check_order_sequence(wh.fact_orders, history)


def check_conservation(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return checks.check_conservation(
        wh.fact_orders, wh.excluded_orders, wh.orders, wh.centroids, wh.raw("geolocation"), wh.cohort_retention, wh.customer_rfm
    )


def _true_counts(wh: Warehouse) -> dict[str, int]:
    return jobs.delivered_rows(wh.spark, wh.source)


# ---------------------------------------------------------------- jobs


def state_growth_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly growth measures for each customer state."""
    wh = _wh(spark, source_dir)
    return slicing.growth(wh.star_schema, ["customer_state"], wh.cfg)


def category_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which product categories are bought together."""
    wh = _wh(spark, source_dir)
    return analyses.category_pairs(wh.fact_order_items, wh.dim_product)


def shipping_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """What distance does to freight, delivery time and late deliveries."""
    wh = _wh(spark, source_dir)
    return analyses.shipping_distance(wh.fact_orders, wh.fact_order_items, wh.dim_seller, wh.customers, wh.centroids)


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """How people moved between segments since the start of the snapshot month."""
    wh = _wh(spark, source_dir)
    month = dt.datetime.combine(wh.cfg.snapshot_month, dt.time())
    return customers.segment_migration(wh.customer_rfm, customers.segments_as_of(wh.fact_orders, month, wh.cfg))


_RAW_STORES: dict[tuple[str, str], Store] = {}


def raw_load(spark: SparkSession, source_dir: str, expected: dict[str, int] | None = None) -> DataFrame:
    """Load the inputs into the session's raw layer for this folder; each call is a run of its own.

    ``expected`` are the row counts named by whoever delivered the files, by default those
    that the files hold.
    """
    key = spark.sparkContext.applicationId, source_dir.rstrip("/")
    if key not in _RAW_STORES:
        _RAW_STORES[key] = _fresh_store(spark, "raw-load")
    source = RawSource(source_dir)
    return jobs.raw_load(spark, source, _RAW_STORES[key], expected or jobs.delivered_rows(spark, source))


def load_profile(spark: SparkSession, source: RawSource) -> DataFrame:
    """Load the inputs into a raw layer of their own and profile every column that arrived."""
    store = _fresh_store(spark, "profiled-load")
    jobs.raw_load(spark, source, store)
    loaded = jobs.raw_layer(store, source)
    return profiling.text_profile({loaded.input_name(t): loaded.read(spark, t) for t in RAW_TABLES})


def check_load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    expected = _true_counts(wh)
    store = _fresh_store(spark, "load-counts")
    jobs.raw_load(spark, wh.source, store)
    log = store.read_log("load_log")
    latest = log.filter(F.col("run_id") == log.agg(F.max("run_id")).first()[0])
    result = checks.check_load_counts(latest, jobs.expected_counts(spark, expected))
    return checks.raise_on(result, F.col("status") == "FAIL", "loaded row counts differ from the expected counts")


def raw_landing_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the nine inputs with the incremental landing streams, then run it again.

    The first run lands every file; the second finds nothing new and lands 0 rows,
    which shows that a rerun never lands a file twice. Returns both runs' log rows.
    """
    wh = _wh(spark, source_dir)
    store = _fresh_store(spark, "landing")
    first = landing.land_new_files(spark, wh.source, store)
    second = landing.land_new_files(spark, wh.source, store)
    return first.unionByName(second)


def rerun_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    store = _fresh_store(spark, "rerun")
    jobs.raw_load(spark, wh.source, store)
    jobs.raw_load(spark, wh.source, store)
    return checks.rerun_comparison(store.read_log("load_log"))


def null_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    store = _fresh_store(spark, "null-recon")
    jobs.raw_load(spark, wh.source, store)
    loaded = jobs.raw_layer(store, wh.source)
    source_nulls = profiling.null_profile(_raw_by_input(wh))
    loaded_nulls = profiling.null_profile({loaded.input_name(t): loaded.read(spark, t) for t in RAW_TABLES})
    return checks.null_count_reconciliation(source_nulls, loaded_nulls)


def _build_through(spark: SparkSession, source_dir: str, label: str, last: str) -> tuple[Store, RawSource, DataFrame]:
    wh = _wh(spark, source_dir)
    store = _fresh_store(spark, label)
    loaded = jobs.raw_load(spark, wh.source, store, _true_counts(wh))
    run_id = int(loaded.first()["run_id"])
    out = loaded
    for step in ("clean", "star", "marts"):
        build = {"clean": jobs.clean_build, "star": jobs.star_build, "marts": jobs.marts_build}[step]
        out = build(spark, store, wh.source, wh.cfg, run_id)
        if step == last:
            break
    return store, wh.source, out


def clean_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_through(spark, source_dir, "clean-build", "clean")[2]


def star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_through(spark, source_dir, "star-build", "star")[2]


def marts_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_through(spark, source_dir, "marts-build", "marts")[2]


def serving_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    store, source, _ = _build_through(spark, source_dir, "serving", "marts")
    return jobs.serving_publish(spark, store, source, DEFAULT)


def check_serving_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    result = serving_publish(spark, source_dir)
    return checks.raise_on(result, F.col("status") == "FAIL", "serving contract broken")


def warehouse_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return jobs.warehouse_rebuild(spark, wh.source, _fresh_store(spark, "rebuild"), wh.cfg, _true_counts(wh))


def control_totals_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control totals from raw, pinned as JSON, read back and compared with the star."""
    wh = _wh(spark, source_dir)
    store = _fresh_store(spark, "control-totals")
    # Written first, as the names and the document both come from these few rows.
    totals = store.write(controls.control_totals({t: wh.raw(t) for t in RAW_TABLES}, wh.cfg), "docs", "control_totals")
    names = [r["test_name"] for r in totals.select("test_name").collect()]
    path = store.path("docs", "control_totals.json")
    controls.write_totals_document(totals, path)
    pinned = controls.read_totals_document(spark, path, names)
    figures = controls.star_figures(wh.orders, wh.fact_orders, wh.fact_order_items, wh.cfg)
    return checks.check_expectations(figures, pinned)


def check_expectations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star figures against the pinned control totals, recorded under a run id; any FAIL stops the job."""
    store = _fresh_store(spark, "expectations")
    run_id = store.next_run_id()
    result = control_totals_run(spark, source_dir).withColumn("run_id", F.lit(run_id).cast("int"))
    store.append_log(result.select("run_id", "test_name", "expected", "actual", "status"), "test_results")
    recorded = store.read_log("test_results").filter(F.col("run_id") == run_id).drop("tested_at")
    return checks.raise_on(recorded, F.col("status") == "FAIL", "expected values not met")


def rfm_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _fresh_store(spark, "rfm-export")
    return jobs.rfm_csv_export(_wh(spark, source_dir).customer_rfm, store.path("exports", "customer_rfm_csv"))


def rfm_independent_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    store = _fresh_store(spark, "rfm-compare")
    second = controls.rfm_from_clean(wh.orders, wh.customers, wh.items, wh.products, wh.sellers, wh.cfg)
    right = jobs.rfm_csv_export(second, store.path("exports", "rfm_second_route_csv"))
    left = wh.customer_rfm
    return checks.table_diff(left, right, list(controls.RFM_EXPORT_COLUMNS))
