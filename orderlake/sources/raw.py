"""The nine raw inputs: declared all-text schemas and readers.

The upstream system exports every column as nullable text. The reader never
infers, trims or casts; typing happens in the cleaning layer, where a failed
cast becomes NULL and is counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlake.sources.csv_records import read_records
from orderlake.sources.storage import path_exists

# Column order of each raw table as the upstream system exports it.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "products": (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
    "category_translation": ("product_category_name", "product_category_name_english"),
}

# File stem of each raw table in an export folder; the order file is called purchases.
DEFAULT_FILE_NAMES: dict[str, str] = {
    "orders": "purchases",
    "customers": "customers",
    "order_items": "order_items",
    "payments": "payments",
    "reviews": "reviews",
    "products": "products",
    "sellers": "sellers",
    "geolocation": "geolocation",
    "category_translation": "category_translation",
}


#: Quotes within a value are doubled; a record that doesn't fit the declared columns stops the read.
CSV_OPTIONS = {"header": True, "escape": '"', "mode": "FAILFAST", "multiLine": True, "encoding": "UTF-8"}


def raw_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


class RawSource:
    """Where the nine raw inputs live and in which format.

    ``source_dir`` holds one file (or folder) per table named ``<stem>.<format>``;
    ``file_names`` maps the logical table name to that stem.
    """

    def __init__(
        self,
        source_dir: str,
        fmt: str = "parquet",
        file_names: dict[str, str] | None = None,
    ) -> None:
        self.source_dir = source_dir.rstrip("/")
        self.fmt = fmt
        self.file_names = dict(DEFAULT_FILE_NAMES if file_names is None else file_names)

    def input_name(self, table: str) -> str:
        return self.file_names[table]

    def path(self, table: str) -> str:
        return f"{self.source_dir}/{self.file_names[table]}.{self.fmt}"

    def exists(self, table: str) -> bool:
        """Whether the input is there, on whatever file system Spark reads the path from."""
        return path_exists(SparkSession.active(), self.path(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return read_raw(spark, self.path(table), table, self.fmt)


def read_raw(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared all-text schema."""
    schema = raw_schema(table)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_records(spark, path, RAW_COLUMNS[table])
    raise ValueError(f"unsupported raw format: {fmt}")


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read an externally computed CSV straight into declared types; a bad value fails the read."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
