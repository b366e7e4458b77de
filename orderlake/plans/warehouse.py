"""The warehouse as a set of lazily built, materialised layers.

``Warehouse`` knows how every object is derived: raw inputs, cleaned tables,
population helpers, star schema and customer marts. Each object is built on
first use and kept (checkpointed to the shared folder when one is configured),
so a session that runs many reports builds every layer once. Any object can be
supplied from outside through ``overrides``, which is how the build jobs make
each layer read the previous layer's written tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import DEFAULT, Settings
from orderlake.operators import checks, cleaning, customers, star
from orderlake.operators.slicing import Star
from orderlake.sources.raw import RawSource
from orderlake.sources.storage import checkpoint_dir, keep_as_table, new_run_dir, path_state

RAW_TABLES = (
    "orders",
    "customers",
    "order_items",
    "payments",
    "reviews",
    "products",
    "sellers",
    "geolocation",
    "category_translation",
)

CLEAN_TABLES = (
    "customers",
    "sellers",
    "geolocation",
    "orders",
    "order_items",
    "payments",
    "category_translation",
    "products",
    "reviews",
)

STAR_OBJECTS = (
    "dim_date",
    "dim_customer",
    "dim_product",
    "dim_seller",
    "fact_orders",
    "fact_order_items",
    "excluded_orders",
)

MART_OBJECTS = ("customer_rfm", "cohort_retention")

# Cleaned tables that are only casts and trims of one raw scan. Reports read them
# straight from that scan unless ``written`` has stored them.
PROJECTION_TABLES = frozenset({"orders", "customers", "order_items", "payments", "sellers"})

# Cleaned tables that may not be handed on with a missing or repeated key.
GATED_TABLES = frozenset({"orders", "order_items", "payments", "category_translation"})


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        source: RawSource | str,
        cfg: Settings = DEFAULT,
        overrides: dict[str, DataFrame] | None = None,
        keep: bool = True,
    ) -> None:
        self.spark = spark
        self.source = source if isinstance(source, RawSource) else RawSource(source)
        self.cfg = cfg
        self.keep_layers = keep
        self._objects: dict[str, DataFrame] = dict(overrides or {})
        self._layer_dir: str | None = None
        self._written: set[str] = set()

    # ------------------------------------------------------------ plumbing

    def _get(self, name: str, build: Callable[[], DataFrame], keep: bool = True) -> DataFrame:
        if name not in self._objects:
            df = build()
            if keep and self.keep_layers:
                df = self._keep(name, df)
            self._objects[name] = df
        return self._objects[name]

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        """Cut lineage of a built layer so that later reports and task retries reuse it.

        With a shared checkpoint folder the layer is written there once as Parquet,
        so reports read back only the columns and row groups they need; a local
        session without one keeps it persisted.
        """
        if checkpoint_dir(self.spark):
            if self._layer_dir is None:
                self._layer_dir = new_run_dir(self.spark, "layers")
            return keep_as_table(df, f"{self._layer_dir}/{name}")
        return df.persist(StorageLevel.MEMORY_AND_DISK)

    def raw(self, table: str) -> DataFrame:
        return self._get(f"raw.{table}", lambda: self.source.read(self.spark, table), keep=False)

    def clean(self, table: str) -> DataFrame:
        builders: dict[str, Callable[[], DataFrame]] = {
            "customers": lambda: cleaning.clean_customers(self.raw("customers")),
            "sellers": lambda: cleaning.clean_sellers(self.raw("sellers")),
            "geolocation": lambda: cleaning.geolocation_centroids(self.raw("geolocation"), self.cfg),
            "orders": lambda: cleaning.clean_orders(self.raw("orders")),
            "order_items": lambda: cleaning.clean_order_items(self.raw("order_items"), self.cfg),
            "payments": lambda: cleaning.clean_payments(self.raw("payments")),
            "category_translation": lambda: cleaning.clean_category_translation(
                self.spark, self.raw("category_translation"), self.cfg
            ),
            "products": lambda: cleaning.clean_products(
                self.raw("products"), self.clean("category_translation"), self.cfg
            ),
            "reviews": lambda: cleaning.dedupe_reviews(self.raw("reviews")),
        }
        return self._get(f"clean.{table}", builders[table], keep=table not in PROJECTION_TABLES)

    def written(self, table: str) -> DataFrame:
        """A cleaned table, stored for later reports; a missing or repeated key in ``GATED_TABLES`` is an error."""
        found = self.clean(table)
        if table not in self._written:
            if table in PROJECTION_TABLES:
                found = self._keep(table, found)
            if table in GATED_TABLES:
                bad = checks.key_violations(found, checks.PRIMARY_KEYS[table])
                checks.raise_on(bad, F.col("violations") > 0, f"missing or repeated keys in {table}")
            self._objects[f"clean.{table}"] = found
            self._written.add(table)
        return found

    def object(self, name: str) -> DataFrame:
        return getattr(self, name)

    def use(self, objects: dict[str, DataFrame]) -> None:
        """Take objects (for example tables read back from storage) instead of building them."""
        self._objects.update(objects)

    def built(self, name: str) -> DataFrame:
        return self._objects[name]

    # ------------------------------------------------------------ cleaned tables

    @property
    def orders(self) -> DataFrame:
        return self.clean("orders")

    @property
    def customers(self) -> DataFrame:
        return self.clean("customers")

    @property
    def items(self) -> DataFrame:
        return self.clean("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.clean("payments")

    @property
    def reviews(self) -> DataFrame:
        return self.clean("reviews")

    @property
    def products(self) -> DataFrame:
        return self.clean("products")

    @property
    def sellers(self) -> DataFrame:
        return self.clean("sellers")

    @property
    def centroids(self) -> DataFrame:
        return self.clean("geolocation")

    @property
    def category_lookup(self) -> DataFrame:
        return self.clean("category_translation")

    # ------------------------------------------------------------ star helpers

    @property
    def order_history(self) -> DataFrame:
        """Always kept: the order fact and the cohorts read it several times."""
        return self._get(
            "order_history",
            lambda: self._keep("order_history", star.order_history(self.orders, self.customers, self.cfg)),
            keep=False,
        )

    @property
    def order_sequence(self) -> DataFrame:
        return star.order_sequence(self.order_history)

    @property
    def sold_by(self) -> DataFrame:
        """Always kept: item lines are matched with orders once for both dimensions, and the item fact looks up its keys here."""
        return self._get(
            "sold_by", lambda: self._keep("sold_by", star.sold_by(self.items, self.orders, self.cfg)), keep=False
        )

    @property
    def review_scores(self) -> DataFrame:
        """The score of each order's review, without its texts unless those are there already."""
        if "clean.reviews" in self._objects:
            return self.reviews.select("order_id", "review_score")
        return cleaning.dedupe_reviews(self.raw("reviews"), ("order_id", "review_score"))

    # ------------------------------------------------------------ star schema

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: star.dim_date(self.spark, self.cfg))

    @property
    def dim_customer(self) -> DataFrame:
        return self._get(
            "dim_customer",
            lambda: star.dim_customer(self.orders, self.customers, self.centroids, self.cfg),
        )

    @property
    def dim_product(self) -> DataFrame:
        return self._get(
            "dim_product", lambda: star.dim_product(self.products, self.sold_by)
        )

    @property
    def dim_seller(self) -> DataFrame:
        return self._get(
            "dim_seller",
            lambda: star.dim_seller(self.sellers, self.centroids, self.sold_by),
        )

    @property
    def fact_orders(self) -> DataFrame:
        return self._get(
            "fact_orders",
            lambda: star.fact_orders(
                self.orders,
                self.items,
                self.payments,
                self.review_scores,
                self.dim_customer,
                self.order_history,
                self.cfg,
            ),
        )

    @property
    def star_schema(self) -> Star:
        """The two facts and four dimensions, for measures sliced by any attribute."""
        return Star(
            self.fact_orders,
            self.fact_order_items,
            self.dim_customer,
            self.dim_product,
            self.dim_seller,
            self.dim_date,
        )

    @property
    def fact_order_items(self) -> DataFrame:
        return self._get(
            "fact_order_items",
            lambda: star.fact_order_items(self.items, self.fact_orders, self.dim_product, self.dim_seller, self.sold_by),
        )

    @property
    def excluded_orders(self) -> DataFrame:
        return self._get("excluded_orders", lambda: star.excluded_orders(self.orders, self.cfg))

    # ------------------------------------------------------------ marts

    @property
    def rfm_base(self) -> DataFrame:
        """Always kept: the scores and the RFM table both read it."""
        return self._get(
            "rfm_base",
            lambda: self._keep("rfm_base", customers.rfm_base(self.fact_orders, self.fact_order_items, self.cfg)),
            keep=False,
        )

    @property
    def rfm_scores(self) -> DataFrame:
        return self._get("rfm_scores", lambda: customers.rfm_scores(self.rfm_base, self.cfg))

    @property
    def customer_rfm(self) -> DataFrame:
        return self._get("customer_rfm", lambda: customers.customer_rfm(self.rfm_base, self.rfm_scores))

    @property
    def cohort_assignment(self) -> DataFrame:
        return self._get(
            "cohort_assignment",
            lambda: customers.cohort_assignment(self.order_history, self.cfg),
            keep=False,
        )

    @property
    def cohort_activity(self) -> DataFrame:
        return self._get(
            "cohort_activity",
            lambda: customers.cohort_activity(self.order_history, self.cohort_assignment, self.cfg),
        )

    @property
    def cohort_retention(self) -> DataFrame:
        return self._get(
            "cohort_retention",
            lambda: customers.cohort_retention(
                self.spark, self.cohort_assignment, self.cohort_activity, self.customer_rfm, self.cfg
            ),
        )


_OPEN: dict[tuple, tuple[tuple, Warehouse]] = {}


def open_warehouse(spark: SparkSession, source_dir: str, cfg: Settings = DEFAULT) -> Warehouse:
    """The session's warehouse over ``source_dir``; later reports share its layers until an input changes."""
    key = (spark.sparkContext.applicationId, id(spark), source_dir.rstrip("/"), cfg)
    source = RawSource(source_dir)
    state = tuple(path_state(spark, source.path(table)) for table in RAW_TABLES)
    if key not in _OPEN or _OPEN[key][0] != state:
        _OPEN[key] = state, Warehouse(spark, source, cfg)
    return _OPEN[key][1]
