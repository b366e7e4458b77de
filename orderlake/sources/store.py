"""Warehouse storage: layer tables and append-only audit logs as Parquet.

Layer tables are always fully replaced (``overwrite``), so a rerun or a restart
after a failure rebuilds them instead of appending twice. Logs are appended
once per completed step, after the step's gates have passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.storage import COMPRESSION, path_exists

LOG_SCHEMAS = {
    "load_log": "run_id int, table_name string, row_count bigint, source_file string",
    "cleaning_log": "run_id int, rule_id string, table_name string, rows_in bigint, rows_out bigint, rows_flagged bigint",
    "build_log": "run_id int, object_name string, rows_written bigint",
    "test_results": "run_id int, test_name string, expected string, actual string, status string",
}

LOG_TIME = {
    "load_log": "load_timestamp",
    "cleaning_log": "rule_applied_at",
    "build_log": "build_applied_at",
    "test_results": "tested_at",
}


class Store:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def layer_dir(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace one layer table and return it read back (which also cuts lineage)."""
        path = self.path(layer, name)
        df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
        return self.spark.read.parquet(path)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return path_exists(self.spark, self.path(layer, name))

    def read_log(self, log: str) -> DataFrame:
        if self.exists("logs", log):
            return self.read("logs", log)
        schema = LOG_SCHEMAS[log] + f", {LOG_TIME[log]} timestamp"
        return self.spark.createDataFrame([], schema)

    def append_log(self, rows: DataFrame, log: str) -> None:
        """Append rows with a UTC time of this step to an audit log."""
        stamped = rows.withColumn(LOG_TIME[log], F.current_timestamp())
        stamped.write.mode("append").parquet(self.path("logs", log))

    def next_run_id(self) -> int:
        """Largest run id in the load log plus 1, or 1 for an empty log."""
        row = self.read_log("load_log").agg(F.max("run_id").alias("m")).first()
        return 1 if row is None or row["m"] is None else int(row["m"]) + 1
